"""The main text of web pages, from flat blocks of text.

A page is cut at its block elements. Each block is described by its number of words, the share
of them inside links, the same figures for its neighbours, the kind of section it stands in,
and, where a class, id or role hints at a side matter, the share of the page's words outside that
section: a wrapper of the whole page leaves nearly none. The page's first article, or a main
element, ends the hints around it. A decision tree trained on the small labelled pages below tells article text from menus,
headers, footers, sidebars, notices, adverts, forms and comments. Scripts, styles and markup
never become text.

Character references are decoded, white space inside a block becomes one space, and the blocks
that stay are joined in page order by an empty line. A null or empty page, or one without
article text, gives an empty text. Pages are handled one by one, so repeated rows and other
columns change nothing; a column named ``text`` or ``n_blocks`` is replaced.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|select|svg|title|iframe)\b[^>]*>.*?"
                   r"(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)>?|<[!?][^>]*>", re.S | re.I)
BLOCKS = set("""address article aside blockquote body button caption center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead tr ul video""".split())
SECTIONS = set("address article aside button details div dl fieldset footer form header main menu nav ol section table ul"
               .split())
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "address"}
HINT = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
                  r"header|masthead|menu|nav|navigation|navbar|newsletter|notices?|popup|promo|promoted|related|replies|"
                  r"share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# classes that tell what a page has, not what a section is
STATE = re.compile(r"(?<!\S)(?:(?:has|with|without|no)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)", re.I)

# Pages made up for training; article blocks begin with '+'.
LABELLED = (
    "<nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><div class=ad>Buy two lamps today</div><article>"
    "<h1>+A walk by the river</h1><p>+The river was high after a week of rain, and few people were out.<p>+So.<p>+We "
    "went on until the old mill, where <a href=c>the path</a> ends.</article><footer>&copy; The Valley Post</footer>",
    "<header><h2>Valley Post</h2><p>News from the valley since the year the bridge was built</header><main><h1>+Bridge "
    "closed</h1><p>+The bridge stays closed until the spring, the council said on Monday evening.<p>+It is old.</main>"
    "<aside><h3>Read more</h3><p>Ten things to see in the valley this summer with children</aside>"
    "<div class='comments'><p>I have crossed this bridge every day for years and will miss it very much.</div>",
    "<div id=menu><a href=a>Start</a> <a href=b>Shop</a> <a href=c>Contact</a></div><div id=content><h1>+Bread at home</h1>"
    "<p>+Mix flour, water and salt and let the dough rest for an hour.<p>+Bake it hot.<ul><li>+500 g flour<li>+10 g salt"
    "</ul></div><div class=cookie-notice>We use cookies to make this site better for all of our readers.</div>",
    "<div><a href=a>Home</a> <a href=b>Archive</a></div><p>+Stars are hard to see from the city, but on the hill above "
    "the lake there are hundreds.<p>+Bring a warm coat.<p><a href=x>Next page of the archive</a><form><p>Your name and "
    "your mail address<button>Send</button></form>",
    "<section class=sidebar><p>The most read stories of the week, chosen by our readers and editors</section><section>"
    "<h2>+The museum</h2><p>+It shows boats and nets.<p>+Entry is free on Sundays, when guides tell how fishing was done."
    "</section><div class='share-links'>Tell a friend</div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul>",
    "<div class='page sidebar right'><ul><li><a href=a>Home</a><li><a href=b>Letters</a></ul><h1><a href=c>+The old ferry</a>"
    "</h1><p>+The ferry crossed the river for eighty years, first with oars and later with an engine that the smith had "
    "built from parts of a threshing machine.<p>+Nobody paid on Sundays.<p>+When the bridge opened, the ferryman tied "
    "the boat to a willow, and there it lay until the flood took both of them away.</div>",
    "<nav><a href=a>Home</a></nav><article><h2><a href=b>+Owls in the barn</a></h2><p>+Two owls have moved in.<h3>+Sources"
    "</h3><ul><li><a href=c>+Birds of the valley, second edition</a><li><a href=d>+Owl counts</a></ul></article><div "
    "class=related><h3><a href=e>Bats in the attic</a></h3><p>They came in May and stayed until the first frost.</div>",
    "<ul><li><a href=a>Home</a><li><a href=b>Garden</a></ul><div><h2><a href=c>+Pruning apple trees</a></h2><p>+Cut in late "
    "winter, when the buds still sleep, and leave the strongest branches.<h2><a href=d>+Tools</a></h2><p>+A sharp saw and "
    "a ladder are enough for most trees.</div><div class=comments><p>Last year I cut mine far too late, in April, and "
    "there was not a single apple on it in autumn, so please do listen to this advice and cut early.<p>Thanks!</div>",
    "<article><header><a href=a>Village life</a></header><h1>+The baker</h1><p>+She opens at five.<div class=share>Send this to "
    "a friend</div><p>+By noon all the bread is gone, and she sleeps.<aside>More about bread and its long history in the "
    "valley</aside><footer>Written by the editors of the village page</footer></article><div class=comments><article>"
    "<p>Her rye bread is the best that I have ever eaten, and I have eaten a lot of it.</article><article><p>True!"
    "</article></div>",
    "<article><h1>+Frost</h1><p>+It came early.<p>+Cover the roses.<p><a href=a>+Frost dates</a></article><a href=b>Home</a>",
    "<h1>+Snow</h1><p>+It fell all night, and in the morning the road to the valley was closed.<p>+Stay at home.",
    "<div><a href=a>Home</a> <a href=b>Woods</a></div><h1>+Mushrooms</h1><p>+Only take those that you "
    "know well, and leave the small ones for the next walk.<p><a href=c>+The full list of mushrooms that grow in the woods "
    "around the valley</a><p>+Go early.<p>+After rain the best places are under old beeches and along the northern path.<ul>"
    "<li><a href=d>Older</a><li><a href=e>Newer</a></ul>",
)

Block = tuple[str, list[float]]


def blocks(page: str | None) -> list[Block]:
    """The page's blocks of text, each with its figures."""
    found: list[tuple[str, int, float, bool, bool, int, int]] = []
    parts: list[str] = []
    linked, link, heading = 0, 0, 0
    open_tags: list[tuple[str, bool, bool, int]] = []  # name, set aside, inside an article, number of the hint
    hints, articles = 0, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(text.split())
            _, aside, article, hint = open_tags[-1] if open_tags else ("", False, False, 0)
            found.append((text, words, min(1.0, linked / words), aside, article, heading, hint))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if link:
            linked += len(text.split())

    page, last = page or "", 0
    for m in TOKEN.finditer(page):
        if m.start() > last:
            add(page[last:m.start()])
        last = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            link = 0 if m[2] else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            link = 0
            heading = int(not m[2] and name[0] == "h" and name[1:].isdigit())
            if name in SECTIONS and not m[2]:
                _, aside, article, hint = open_tags[-1] if open_tags else ("", False, False, 0)
                if name == "main" or name == "article" and not articles:
                    hint = 0
                articles += name in ("article", "main")
                if not hint and m[4] and any(HINT.search(STATE.sub("", a or b or c)) for a, b, c in NAMED.findall(m[4])):
                    hints += 1
                    hint = hints
                open_tags.append((name, aside or name in ASIDE, article or name in ("article", "main"), hint))
            elif name in SECTIONS:
                place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
                if place is not None:
                    del open_tags[place:]
    add(page[last:])
    close()
    under = [0] * (hints + 1)
    for block in found:
        under[block[6]] += block[1]
    out = []
    for i, (text, words, density, aside, article, head, hint) in enumerate(found):
        before = found[i - 1][1:3] if i else (0, 0.0)
        after = found[i + 1][1:3] if i + 1 < len(found) else (0, 0.0)
        side = 1.0 if aside else 1 - under[hint] / sum(under) if hint else 0.0
        out.append((text, [words, density, *before, *after, side, article, head]))
    return out


Tree = tuple | bool


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> Tree:
    """A decision tree: (figure, limit, tree up to the limit, tree above it) or a verdict."""
    if depth == 0 or labels.all() or not labels.any():
        return bool(labels.mean() >= 0.5)

    def impurity(side: np.ndarray) -> float:
        return len(side) * side.mean() * (1 - side.mean()) if len(side) else 0.0

    choices = []
    for figure in range(rows.shape[1]):
        values = np.unique(rows[:, figure])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, figure] <= limit
            choices.append((impurity(labels[low]) + impurity(labels[~low]), figure, float(limit)))
    if not choices:
        return bool(labels.mean() >= 0.5)
    _, figure, limit = min(choices)
    low = rows[:, figure] <= limit
    return figure, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def judge(tree: Tree, figures: list[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if figures[tree[0]] <= tree[1] else tree[3]
    return tree


@lru_cache(1)
def train() -> Tree:
    labelled = [b for page in LABELLED for b in blocks(page)]
    return grow(np.array([figures for _, figures in labelled], float), np.array([text[0] == "+" for text, _ in labelled]))


def extract_main_text(df: DataFrame, page: str = "html") -> DataFrame:
    """Replaces the page by its main ``text`` and ``n_blocks``, the number of blocks in it."""
    tree = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [[text for text, figures in blocks(x) if judge(tree, figures)] for x in batch.column(page).to_pylist()]
            kept = {n: batch.column(n) for n in batch.schema.names if n not in (page, "text", "n_blocks")}
            yield pa.RecordBatch.from_pydict(kept | {"text": pa.array(["\n\n".join(c) for c in chosen], pa.string()),
                                                     "n_blocks": pa.array([len(c) for c in chosen], pa.int32())})

    fields = [f for f in df.schema.fields if f.name not in (page, "text", "n_blocks")]
    return df.mapInArrow(run, T.StructType(fields + [T.StructField("text", T.StringType()),
                                                     T.StructField("n_blocks", T.IntegerType())]))
