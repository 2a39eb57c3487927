"""Tests for HTML main text extraction. All pages are synthetic except those from the sample table."""

import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearlab.llm.html_lines import Line, extract_page_lines
from nearlab.llm.html_text import LineBlockConfig, extract_main_text
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_prose, with_conflicting_columns

PARAGRAPHS = [generate_prose(1, 80), "Short one.", generate_prose(2, 50), "End."]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{number}">Section number {number}</a></li>' for number in range(6)
)
ASIDE = generate_prose(3, 120)


def main_text(page: str) -> str:
    return "\n".join(LineBlockConfig().main_lines(extract_page_lines(page)))


def wrap_in_boilerplate(article: str) -> str:
    """Wrap the article in boilerplate blocks, some of them long, with no identifying tags or attributes."""
    before = f"<div><h1>My site</h1></div><div>Log in</div><div><ul>{LINKS}</ul></div>"
    after = f"<div>Buy now</div><div><p>{generate_prose(5, 70)}</p></div><div><h3>About</h3><p>{generate_prose(6, 90)}</p></div>"
    return f"<html><body>{before}{article}{after}<div>Imprint</div></body></html>"


def reference_main_lines(lines: list[Line], window: int, threshold: int) -> list[str]:
    rows = []
    for line in lines:
        length = line.weight * (
            max(line.length, threshold) if line.is_headline else line.length
        )
        rows += [("", 0)] * (window * line.opens_part) + [(line.text, length)]
    sums = [
        sum(length for _, length in rows[max(i - window + 1, 0) : i + 1])
        for i in range(len(rows))
    ]
    regions = []
    for i in (i for i, (_, length) in enumerate(rows) if length):
        if regions and all(sums[regions[-1][-1] : i]):
            regions[-1].append(i)
        else:
            regions.append([i])
    candidates = [
        region
        for region in regions
        if max(sums[i] for i in region) >= min(threshold, max(sums) / 2)
    ]
    best_region = max(
        candidates, key=lambda region: sum(rows[i][1] for i in region), default=None
    )
    return (
        [text for text, _ in rows[best_region[0] : best_region[-1] + 1] if text]
        if best_region
        else []
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{ASIDE}</aside><footer>c</footer>",
        f'<div class="cookie-notice">{ASIDE}</div><div id="story">{BODY}</div><div id="comments"><p>{ASIDE}</div>',
        f"<div>{ASIDE}</div><main>{BODY}<form><label>{ASIDE}</label></form></main>",
        f"<article>{BODY}<article><p>{ASIDE}</p></article></article>",
        f'<body class="sidebar"><form><div class="with-sidebar"><main>{BODY}</main></div></form>',
        f'<title>{ASIDE}</title><style>p {{}}</style>{BODY}<script>x = "<p>{ASIDE}</p>"</script><!-- {ASIDE} -->',
        f'{BODY}<p hidden>{ASIDE}<div style="display: none">{ASIDE}</div>',
        BODY.replace(
            "<p>Short",
            '<div class="ad"><div>Buy</div> now</div><p class="promo">Sale<p>Short',
        ),
    ],
)
def test_removes_marked_boilerplate_and_preserves_article(page):
    assert main_text(page) == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>My site</div><ul>{LINKS}</ul><div>{BODY}</div><div><p>Nice post, thanks!</p></div><div>Imprint</div>",
        f"<p>My site<ul>{LINKS}</ul>{BODY}<ul>{LINKS}</ul><p>All rights reserved.",
        f"<table><tr><td><p>Weather: fine</p></td><td>{BODY}</td><td><p>Our shop is open.</p></td></tr></table>",
    ],
)
def test_text_density_finds_article_without_semantic_markup(page):
    assert len(extract_page_lines(page)) > len(PARAGRAPHS)
    assert main_text(page) == "\n".join(PARAGRAPHS)


@given(
    line_specs=st.lists(
        st.tuples(
            st.sampled_from([0, 0, 1, 40, 200]),
            st.sampled_from([1, 5]),
            *[st.booleans()] * 2,
        )
    ),
    window=st.integers(1, 4),
)
def test_main_lines_match_sliding_window_reference(line_specs, window):
    lines = [Line(f"line {i}", *spec) for i, spec in enumerate(line_specs)]
    assert LineBlockConfig(window, 300).main_lines(lines) == reference_main_lines(
        lines, window, 300
    )


def test_text_density_selects_same_sample_lines_with_plain_divs(sample_dir):
    for page in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist():
        plain_page = re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        selected_lines = LineBlockConfig().main_lines(extract_page_lines(page))
        assert selected_lines == reference_main_lines(
            extract_page_lines(plain_page), 3, 300
        )
        assert (
            len(extract_page_lines(plain_page))
            > len(extract_page_lines(page))
            > len(selected_lines)
            > 1
        )


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", "<main>{}</main>", '<div class="story">{}</div>']
)
@pytest.mark.parametrize(
    ("inner", "lines"),
    [
        (
            f'<h1>Title</h1><div class="article-body ad-free">{BODY}</div>',
            ["Title", *PARAGRAPHS],
        ),
        (
            f'{BODY}<p>closed at <span class="share-price">42</span> today</p>',
            [*PARAGRAPHS, "closed at 42 today"],
        ),
        (
            f'{BODY}<section id="related-work"><h2>Others</h2><p>Few.</p></section>',
            [*PARAGRAPHS, "Others", "Few."],
        ),
        (
            f'{BODY}<pre>x = 1 <span class="hljs-comment comment"># one</span></pre>',
            [*PARAGRAPHS, "x = 1 # one"],
        ),
        (f"<header><h2>Title</h2></header>{BODY}", ["Title", *PARAGRAPHS]),
        (
            f'<h1>Title</h1><p>By A. Writer</p><div class="text">{BODY}</div>',
            ["Title", "By A. Writer", *PARAGRAPHS],
        ),
        (
            f"<div><h1>T</h1></div><div>By</div><div><p>So</p></div><div>{BODY}</div>",
            ["T", "By", "So", *PARAGRAPHS],
        ),
        (
            f"{BODY}<ul>{LINKS}</ul>{BODY}",
            [*PARAGRAPHS, *(f"Section number {i}" for i in range(6)), *PARAGRAPHS],
        ),
        (
            f'{BODY}<p><a href="/report">Read the report</a></p>',
            [*PARAGRAPHS, "Read the report"],
        ),
        (
            f'{BODY}<div class="figure"><p>A caption</p></div>{BODY}',
            [*PARAGRAPHS, "A caption", *PARAGRAPHS],
        ),
        (
            f'{BODY}<div class="notice"><p>Mind this.</p></div>{BODY}',
            [*PARAGRAPHS, "Mind this.", *PARAGRAPHS],
        ),
        (
            f"{BODY}<table><tr><td>1</td><td>2</td></tr></table>",
            [*PARAGRAPHS, "1", "2"],
        ),
        (
            f'<div class="part">{BODY}</div><div class="ad">Sale</div><div class="part">{BODY}</div>',
            PARAGRAPHS * 2,
        ),
        (
            "".join(f"<div><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS),
            PARAGRAPHS,
        ),
        ("<br><br>".join(PARAGRAPHS), PARAGRAPHS),
        (
            f'{BODY}<div class="ad-slot">Sale</div><aside>{ASIDE}</aside>{BODY}',
            PARAGRAPHS * 2,
        ),
        (
            f'{BODY}<section class="user-comments"><h2>Replies</h2>{f"<p>{ASIDE}</p>" * 30}</section>',
            PARAGRAPHS,
        ),
        (
            f'{BODY}<div class="adSlot">Sale</div>{BODY}<div id="commentList"><p>{ASIDE}</p></div>',
            PARAGRAPHS * 2,
        ),
        (f"{BODY}<section><h2>3 Comments</h2><p>{ASIDE}</p></section>", PARAGRAPHS),
        (
            f"{BODY}<div><h3>Reader comments</h3>{f'<p>{ASIDE}</p>' * 30}</div>",
            PARAGRAPHS,
        ),
        (
            f"{BODY}<section><h2>Comments</h2><p>Use #.</p></section>",
            [*PARAGRAPHS, "Comments", "Use #."],
        ),
        (
            f"{BODY}<blockquote>So.<footer>Kim</footer></blockquote>{BODY}",
            [*PARAGRAPHS, "So.", "Kim", *PARAGRAPHS],
        ),
        (
            f'{BODY}<svg><title/></svg><script src="a.js" /><video>No video support.</video>{BODY}',
            PARAGRAPHS * 2,
        ),
        (
            f"<h1>T</h1><div><h2>A</h2>{BODY}</div><div><h2>B</h2><p>So</p></div>",
            ["T", "A", *PARAGRAPHS, "B", "So"],
        ),
    ],
    ids=lambda value: "" if isinstance(value, list) else value.replace(BODY, "")[:40],
)
def test_extracts_full_article_without_surrounding_boilerplate(frame, inner, lines):
    assert main_text(wrap_in_boilerplate(frame.format(inner))) == "\n".join(lines)


@pytest.mark.parametrize(
    "page",
    [
        '<div>Log in</div><div id="text"><div>{0}</div><div class="figure"><p>{1}</p></div><div>{2}</div></div>',
        "<div><h1>My site</h1><p>All the news</p></div><div>Log in</div><div><p>{0}<h2>{1}</h2><p>{2}</div>",
        '<div class="section"><p>{0}</div><div class="section"><h2>{1}</h2><p>{2}</div><div>Imprint</div>',
        '<div class="notice">{3}</div><p>{0}<p>{1}<p>{2}',
        "<main><article><p>{0}<h1>{1}</h1><p>{2}</article><section><article><p>{3} {3}</article></section></main>",
        '<article><p>{0}<h1>{1}</h1><p>{2}<div class="post-comments"><p>{3}</div><form><p>{3} {3} {3}</form></article>',
        '<article><p>{0}<section id="cookies"><p>{1}</section><p>{2}</article>',
    ],
)
def test_extracts_article_without_single_dedicated_container(page):
    assert main_text(page.format(*PARAGRAPHS[:3], ASIDE)) == "\n".join(PARAGRAPHS[:3])


def test_includes_live_blog_entries():
    entries = "".join(
        f"<article><p>{paragraph}</p></article>" for paragraph in PARAGRAPHS
    )
    page = wrap_in_boilerplate(
        f"<article><h1>Title</h1><p>By A. Writer</p>{entries}</article>"
    )
    assert main_text(page) == "\n".join(["Title", "By A. Writer", *PARAGRAPHS])


@pytest.mark.parametrize(
    "menu",
    [f"<ul>{LINKS}</ul>", '<div><a href="/">Home</a> &gt; <a href="/n">News</a></div>'],
)
def test_removes_menu_above_headline_inside_main_element(menu):
    assert main_text(f"<main>{menu}<h1>Title</h1>{BODY}</main>") == "\n".join(
        ["Title", *PARAGRAPHS]
    )


def test_excludes_long_comment_thread_identified_only_by_heading():
    page = f"<div>{BODY}</div><div><h3>Comments</h3><div><p>{generate_prose(7, 2000)}</p></div></div>"
    assert main_text(page) == "\n".join(PARAGRAPHS)


def test_extracts_article_from_page_wrapped_in_form():
    page = f"<form>{wrap_in_boilerplate(f'<div><h2>Title</h2>{BODY}</div>')}</form>"
    assert (
        main_text(page)
        == main_text(f"<form><h2>Title</h2>{BODY}</form>")
        == "\n".join(["Title", *PARAGRAPHS])
    )


def test_prefers_article_with_headline_over_longer_unmarked_thread():
    thread = "".join(
        f"<div><p>{generate_prose(seed, 90)}</p></div>" for seed in range(5)
    )
    assert main_text(
        f"<div><h1>Title</h1>{BODY}</div><div>{thread}</div>"
    ) == "\n".join(["Title", *PARAGRAPHS])


def test_prefers_main_text_over_teasers_tagged_as_articles():
    teasers = "".join(
        f"<article><h3>More</h3><p>{generate_prose(seed, 12)}</p></article>"
        for seed in range(9)
    )
    assert main_text(f"<div>{BODY}</div><div>{teasers}</div>") == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1>Hi</h1><p><b>Hi<br><p>x</article><footer>A long footer, far longer.</footer>",
            "Hi\nHi\nx",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Text</p><footer>Tags</footer></article>",
            "Title\nText",
        ),
        ("<P> a \n\t b<I>c</I> <a href='x>y'>d</a> </P>", "a bc d"),
        (
            "<p>&lt;b&gt; &amp;amp; &eacute;&#233;&#xE9; &am 1 < 2</p>",
            "<b> &amp; ééé &am 1 < 2",
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 20}65;</p>", "\ufffd A"),
        ("plain text", "plain text"),
        ("<p>kept</p><!-- never closed <p>gone", "kept"),
        ("<p>kept</p><a href=", "kept"),
        (f"<nav>{LINKS}</nav><article></article><footer>c</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<div>x", "<b>", "</i>", "<!--", "<script>", "&#", "<p>x"],
)
def test_runs_in_linear_time_on_pathological_input(piece):
    start_time = time.process_time()
    main_text(piece * 100_000)
    assert time.process_time() - start_time < 10


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </div> <div> <article> </article> <h1> <nav> <br/> x < >".split()
        )
    )
)
def test_arbitrary_markup_yields_nonempty_trimmed_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in LineBlockConfig().main_lines(
            extract_page_lines(" ".join(fragments))
        )
    )


def test_handles_null_duplicate_and_long_pages(spark):
    long_text = generate_prose(4, 300_000)
    rows = [(1, "u", "<p>😀é</p>")] * 2 + [
        (None, None, None),
        (2, "u", ""),
        (3, None, f"<p>{long_text}"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    expected = [
        (None, None, "", 0),
        *[(1, "u", "😀é", 2)] * 2,
        (2, "u", "", 0),
        (3, None, long_text, len(long_text)),
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(
                pages.withColumns({"text": pages.url, "n_chars": pages.url})
            )
        )
        == expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
