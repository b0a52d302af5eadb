"""Small labelled pages that the block classifier learns from.

They are made up for training. A block that belongs to the article starts with ``+``, any
other with ``-``.
"""

LABELLED_PAGES = [
    """<html><head><title>Tides</title></head><body><nav><ul><li><a href=/>-Home</a><li><a href=/t>-Tides</a></ul></nav>
    <div class="ad">-Buy a boat today, every model on sale until Sunday.</div>
    <article><h1>+How tides work</h1><p>+The moon pulls the near side of the sea more strongly than the far side, and so two bulges form.</p>
    <p>+Why two?</p><p>+The second bulge is the water that the earth leaves behind as it is drawn towards the moon.</p></article>
    <footer>-(c) Harbour Press &middot; -All rights reserved here and elsewhere.</footer></body></html>""",
    """<body><header><a href=/>-The Daily Loaf</a><p>-Bread news since 1990 for everyone who bakes</p></header>
    <main><h1>+Rye</h1><p>+Rye ferments fast.</p><p>+A rye dough holds less gas, because its gluten is weak and its pentosans bind much of the water.
    </p><ul><li>+500 g rye flour</li><li>+400 g water</li></ul><p>+Bake hot.</p></main>
    <aside><h3>-Most read</h3><a href=1>-Ten ovens we like</a><p>-A weekly letter with recipes from readers in many towns.</p></aside>
    <footer><a href=i>-Imprint</a> <a href=p>-Privacy</a></footer></body>""",
    """<body><div id="cookie-notice">-We use cookies to keep this site running and to learn how it is used.</div>
    <div class="menu"><a href=a>-News</a> <a href=b>-Sport</a></div>
    <div class="content"><h2>+A long winter</h2><p>+Snow fell for nine weeks, and the pass stayed closed until the end of April this year.</p>
    <p>+Nobody minded.</p><p>+The <a href=x>+village shop</a> had stored flour, oil and candles since the first frost of autumn.</p></div>
    <div class="comments"><h3>-3 comments</h3><p>-Great piece, it reminded me of the winter when my father was a boy in the valley.</p><p>-Agreed!</p></div>
    <form><label>-Your comment</label><button>-Send</button></form></body>""",
    """<body><table><tr><td><a href=1>-Start</a></td><td><a href=2>-Archive</a></td></tr></table>
    <h1>+Notes on clocks</h1><p>+A pendulum keeps time because its swing hardly depends on how wide it is, as long as it is small.</p>
    <p>+The escapement lets one tooth pass at every swing and gives the pendulum a little push in return for it.</p>
    <p><a href=3>-Next page</a> <a href=4>-Previous page</a></p><p><a href=5>-Contact</a></p></body>""",
    """<body><div><a href=1>-Home</a></div><div><a href=2>-Shop</a></div>
    <div>+Glass is neither a crystal nor a liquid that flows; its atoms are as disordered as in a melt but stay where they are.</div>
    <div>+Old windows are thicker at the bottom because panes were uneven and glaziers set the heavy edge down.</div>
    <div><a href=3>-Terms</a></div><div><a href=4>-Help</a></div></body>""",
    """<body><nav><a href=1>-Up</a></nav><article><header><h1>+Moss</h1></header><p>+Moss has no roots.</p><blockquote>+It drinks with its leaves.</blockquote>
    <div class="advert">-Moss killer, half price.</div><p>+After rain a cushion of moss can hold twenty times its own weight in water.</p>
    <section class="related"><a href=2>-Ferns</a><p>-Lichens are partnerships of a fungus and an alga.</p></section>
    <section id="comments"><p>-I have moss on my roof and wonder whether it does any harm to the tiles.</p></section></article><footer><p>-Garden Club</p></footer></body>""",
    """<body><div class="sidebar"><p>-About me: I write about maps, old and new, and the people who drew them.</p><a href=1>-More</a></div>
    <div class="post"><p>+Maps lie, and they have to.</p><p>+A road drawn to scale would be thinner than a hair, so every map widens its roads.</p></div>
    <div class="share"><a href=2>-Share</a></div><div class="newsletter">-Get one map a week by mail, free of charge.</div></body>""",
    """<body><nav><ul><li><a href=1>-One</a><li><a href=2>-Two</a></ul></nav><div class="notice">-This site will be down for repairs on Monday night.</div>
    <article><h1>+Ice</h1><p>+It floats.</p></article><footer>-Text under a free licence. -Printed on paper.</footer></body>""",
    """<body class="single"><div class="has-sidebar"><article class="post tag-travel"><h1>+Night trains</h1><p>+A sleeper leaves at nine and is in the south by breakfast.</p>
    <p>+Bring socks.</p></article><div class="sidebar"><p>-Our ten favourite stations, chosen by readers.</p><a href=1>-More</a></div></div><footer>-Rail Letter</footer></body>""",
    """<body><div id="header-wrapper" class="sidebar"><div class="menu"><a href=1>-Home</a></div><div class="entry" aria-hidden="false"><p>+Salt keeps cabbage crisp while it sours.</p>
    <svg-icon></svg-icon><p>+Two weeks in a cool cellar are enough, and the jar must never be shut tight.</p></div><div class="comments"><p>-Mine went soft.</p></div></div></body>""",
    """<body><nav><a href=1>-Home</a></nav><article><h1>+Wells</h1><p>+A dug well is wide enough for a person and seldom deeper than ten metres.</p>
    <p><a href=2>+A survey of all wells in the county</a></p><p>+Most are dry by August.</p></article><div>-Copyright 2019 County Press</div><div>-Built with care in the valley</div></body>""",
    """<body><div><a href=1>-Home</a></div><article><p>+Oats need rain in June.</p><p><a href=2>+The full table of yields since the war</a></p><p>+Barley forgives a dry month, and so it stands on the hills.</p>
    </article><div>-Write to us by post, we read every letter.</div><div><a href=3>-Contact</a></div><div>-Copyright Farm Weekly</div></body>""",
    """<body><div><a href=1>-Home</a></div><div><a href=2>-Books</a></div><div><a href=3>-Shop</a></div><h1>+Paper</h1><p>+Rags made better paper than wood does, since their fibres are long and free of acid.</p>
    <p>+Mills stood by clear streams.</p><p>+A vat man lifted the mould some two thousand times a day and shook it so that the fibres locked.</p><div><a href=4>-Next</a></div><div>-Copyright 2020 Paper Press</div></body>""",
    """<body><div><a href=1>-Start</a></div><div><a href=2>-Letters</a></div><h1>+Slate roofs</h1><p>+A slate roof outlives the nails that hold it.</p><p>+Copper nails cost more but last as long as the stone, which may be two hundred years.</p>
    <p>+Moss does no harm.</p><div><a href=3>-About</a></div><div><a href=4>-Imprint</a></div><div>-All rights reserved</div></body>""",
    """<body><div><a href=1>-News</a></div><div><a href=2>-Sport</a></div><div><a href=3>-Weather</a></div><div>+The ferry runs again from Monday, after a winter in dock and a new coat of paint.</div>
    <div>+Tickets cost the same.</div><div>+The first boat leaves at six and carries the post, the milk and the children of the outer islands.</div><div><a href=4>-More news</a></div><div>-Copyright Island Echo</div></body>""",
    """<body><div><a href=1>-Home</a></div><div><a href=2>-Archive</a></div><p>+Bees dance to tell the others where the flowers are.</p>
    <p>+The angle of the dance to the comb is that of the flight to the sun, and its length tells how far to go.</p><p>+On cloudy days the bees still know where the sun stands, by the light of the clear patches.</p></body>""",
    """<h2>+Ink</h2><p>+Oak galls, iron salt and gum made an ink that darkened on the page for weeks after it was written.</p><p>+It bites into the paper, which is why nobody could scrape it off without leaving a trace.</p>""",
    """<body><p>+Rope was made in long sheds, where men walked backwards all day and let the hemp run from their waists.</p><p>+A ship needed forty kilometres of it, and all of that was tarred by hand in the yard.</p></body>""",
    """<body><div><a href=1>-Back</a></div><p>+The bridge was closed at noon, when the river reached the lower beams and began to carry trees.</p><p>+By evening the water had fallen by a metre, and the first cars were let across at walking pace.</p></body>""",
]
