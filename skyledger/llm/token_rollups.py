"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Inserts, deletes and revised counts become signed sums, so a total is the sum of what all
batches added. A batch counts once however often it is committed: its sums are written to a
folder of their own, and the first marker that names one under the batch's id decides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table, store, write_whole
from skyledger.llm.token_shards import default_tokenizer, token_counts
from skyledger.session import new_work_dir, ship_package

KEYS = ("source", "lang", "version")


def signed_changes(changes: DataFrame) -> DataFrame:
    """The sums that ``changes`` add: source, lang, version, docs, tokens.

    Columns: op (insert, delete or revise), source, lang, version, tokens, and for a revision
    old_version and old_tokens. NULL keys form groups of their own and NULL counts are 0.
    """
    plus = changes.where("op in ('insert', 'revise')").select(*KEYS, F.lit(1).alias("sign"), "tokens")
    minus = changes.where("op = 'delete'").select(*KEYS, F.lit(-1).alias("sign"), "tokens")
    before = changes.where("op = 'revise'").select("source", "lang", F.col("old_version").alias("version"), F.lit(-1).alias("sign"), F.col("old_tokens").alias("tokens"))
    return plus.unionByName(minus).unionByName(before).groupBy(*KEYS).agg(
        F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens")
    )


class TokenRollup:
    """Additive totals under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _committed(self) -> dict[str, str]:
        from pyarrow import fs

        files, root = store(f"{self.folder}/commits")
        found = files.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return {f.base_name: files.open_input_stream(f.path).read().decode() for f in found if not f.base_name.startswith(".")}

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch; False, without effect, where one of this name (letters, digits, ``-``) is there already."""
        if batch in self._committed():
            return False
        part = f"{batch}-{uuid.uuid4().hex[:12]}"
        signed_changes(changes).write.parquet(f"{self.folder}/deltas/{part}")
        write_whole(f"{self.folder}/commits", batch, part.encode())
        return True

    def totals(self) -> DataFrame:
        """docs and tokens by source, lang and version over all batches; groups that came to nothing are left out."""
        parts = [f"{self.folder}/deltas/{p}" for p in self._committed().values()]
        empty = self.spark.createDataFrame([], "source string, lang string, version string, docs long, tokens long")
        rows = self.spark.read.parquet(*parts) if parts else empty
        return rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0 or tokens != 0")


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus: docs and tokens of all documents, kept_docs and kept_tokens without the toxic ones.

    Documents are first counted by an estimate from their length, then revised to the exact
    count of the tokenizer; after these totals, those labelled toxic are taken out.
    """
    ship_package(spark)
    work, tokenizer = new_work_dir(spark, "token-rollup"), default_tokenizer()
    exact = tokenizer.rsplit("/", 1)[-1].removesuffix(".json")
    docs = read_table(spark, folder, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long")
    docs.select("doc_id", "source", "lang", size.alias("old_tokens"), token_counts(tokenizer)(F.col("text").cast("string")).alias("tokens")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts").withColumns({"version": F.lit(exact), "old_version": F.lit("estimate")})
    toxic = read_table(spark, folder, "labels").where("toxic = 1").select("doc_id").distinct()
    rollup = TokenRollup(spark, work)
    arrived = counts.select("source", "lang", F.col("old_version").alias("version"), F.col("old_tokens").alias("tokens"), "old_version", "old_tokens")
    rollup.commit("arrived", arrived.withColumn("op", F.lit("insert")))
    rollup.commit("counted", counts.withColumn("op", F.lit("revise")))
    everything = rollup.totals()
    rollup.commit("toxic", counts.join(toxic, "doc_id", "left_semi").withColumn("op", F.lit("delete")))
    none = F.lit(0).cast("long")
    kept = rollup.totals().select(*KEYS, none.alias("docs"), none.alias("tokens"), F.col("docs").alias("kept_docs"), F.col("tokens").alias("kept_tokens"))
    both = everything.withColumns({"kept_docs": none, "kept_tokens": none}).unionByName(kept)
    return both.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in ("docs", "tokens", "kept_docs", "kept_tokens")))
