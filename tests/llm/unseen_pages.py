"""Hand-written synthetic pages held out to evaluate the extractor. Don't tune it or its layouts on them."""

TITLE = "A harbour learns to live with the tide"
FIRST_PARAGRAPH = "For two centuries the quay stood a clear metre above the highest water, and nobody thought to measure it."
SECOND_PARAGRAPH = "Last winter it flooded four times. The fishing fleet now unloads at a floating stage behind the old ice house."
THIRD_PARAGRAPH = "Engineers would like to raise the wall, while the oyster growers fear what that would do to the current."
SIDEBAR_TEXT = "Five walks along the coast that are at their best in early spring, with maps and places to eat."
COMMENT_TEXT = "My grandfather worked on that quay and he always said that the sea would come for it in the end."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f"<li><a href=/{name}>{name}</a></li>"
    for name in ("Start", "Region", "Weather", "Culture")
)
ARTICLE_BLOCKS = [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

# Maps each page name to its HTML and expected article blocks.
UNSEEN_PAGES = {
    "encyclopedia": (
        f'<div id="panel"><ul>{LINKS_HTML}</ul></div><div id="content" role="main"><h1 id="firstHeading">{TITLE}</h1>'
        f'<div class="parser-output">{BODY_HTML}</div><div id="catlinks"><ul>{LINKS_HTML}</ul></div></div>'
        '<div role="contentinfo">This page was last edited on 3 May.</div>',
        ARTICLE_BLOCKS,
    ),
    "manual": (
        f'<div class="drawer" role="navigation"><ul>{LINKS_HTML}</ul></div><div class="document"><h1>{TITLE}</h1>'
        f'<p>{FIRST_PARAGRAPH}</p><div class="highlight"><pre>level = gauge.read()</pre></div><p>{SECOND_PARAGRAPH}</p></div>'
        '<div class="prev-next"><a href=/a>Previous</a> <a href=/b>Next</a></div>',
        [TITLE, FIRST_PARAGRAPH, "level = gauge.read()", SECOND_PARAGRAPH],
    ),
    "utility classes": (
        f'<div class="flex sticky top-0"><ul>{LINKS_HTML}</ul></div><div class="mx-auto max-w-2xl px-4">'
        f'<h1 class="text-3xl font-bold">{TITLE}</h1>{BODY_HTML}</div><div class="mt-8 text-xs">© 2024 Coast Post</div>',
        ARTICLE_BLOCKS,
    ),
    "grid": (
        f'<div class="navbar"><ul>{LINKS_HTML}</ul></div><div class="container"><div class="row"><div class="col-md-8">'
        f'<h1>{TITLE}</h1>{BODY_HTML}</div><div class="col-md-4"><div class="card"><h5>Most read</h5><ul>{LINKS_HTML}</ul></div>',
        ARTICLE_BLOCKS,
    ),
    "generated names": (
        f'<div class="sc-a81x"><ul>{LINKS_HTML}</ul></div><div class="sc-k2p0"><h1 class="sc-9ff">{TITLE}</h1>{BODY_HTML}</div>'
        f'<div class="sc-zz41"><h3>3 comments</h3><div class="sc-u7"><b>Pia</b><p>{COMMENT_TEXT}</p><a href=#>Reply</a>',
        ARTICLE_BLOCKS,
    ),
    "french names": (
        f'<div id="entete"><ul>{LINKS_HTML}</ul></div><div id="contenu"><h1>{TITLE}</h1>{BODY_HTML}</div>'
        f'<div id="commentaires"><p>{COMMENT_TEXT}</p></div><div id="pied">Mentions légales</div>',
        ARTICLE_BLOCKS,
    ),
    "custom elements": (
        f"<site-header><ul>{LINKS_HTML}</ul></site-header><story-page><h1>{TITLE}</h1><story-body>{BODY_HTML}</story-body>"
        "</story-page><site-footer>All rights reserved. Terms and privacy.</site-footer>",
        ARTICLE_BLOCKS,
    ),
    "figures and a table": (
        f"<nav><ul>{LINKS_HTML}</ul></nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><table><tr><th>Year<th>Floods<tr><td>2023"
        f"<td>4</table><blockquote><p>We have run out of sandbags.</p></blockquote><p>{SECOND_PARAGRAPH}</p></article>",
        [
            TITLE,
            FIRST_PARAGRAPH,
            "Year",
            "Floods",
            "2023",
            "4",
            "We have run out of sandbags.",
            SECOND_PARAGRAPH,
        ],
    ),
    "recipe": (
        f'<header><ul>{LINKS_HTML}</ul></header><div class="recipe"><h1>Mussels</h1><p>{FIRST_PARAGRAPH}</p><ul class="ingredients">'
        f'<li>1 kg mussels<li>2 shallots</ul><ol class="steps"><li>{SECOND_PARAGRAPH}</ol></div><aside><p>{SIDEBAR_TEXT}</p></aside>',
        ["Mussels", FIRST_PARAGRAPH, "1 kg mussels", "2 shallots", SECOND_PARAGRAPH],
    ),
    "split by offers": (
        f'<main><h1>{TITLE}</h1><div class="chunk"><p>{FIRST_PARAGRAPH}</p></div><div class="dfp-slot">Advertisement</div>'
        f'<div class="chunk"><p>{SECOND_PARAGRAPH}</p></div><div class="cta"><p>Sign up for our free daily newsletter.</p></div>'
        f'<div class="chunk"><p>{THIRD_PARAGRAPH}</p></div></main>',
        ARTICLE_BLOCKS,
    ),
    "line breaks": (
        f"<center><a href=/>Start</a> - <a href=/g>Guestbook</a></center><hr><h2>{TITLE}</h2><font>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}"
        f"<br><br>{THIRD_PARAGRAPH}</font><hr><address>Write to the webmaster</address>",
        ARTICLE_BLOCKS,
    ),
    "cards after the story": (
        f'<main><article><h1>{TITLE}</h1>{BODY_HTML}</article><div class="more-stories"><h2>Keep reading</h2>'
        + f'<div class="card"><h3><a href=/n>Along the coast</a></h3><p>{SIDEBAR_TEXT}</p></div>'
        * 3,
        ARTICLE_BLOCKS,
    ),
}
