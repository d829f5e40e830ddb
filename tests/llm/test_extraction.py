"""Test wrapper inference and text extraction on synthetic pages."""

import html
import random
import re
from functools import reduce

import pytest

from roadledger.llm import extraction, queries, wrappers
from roadledger.llm.articles import extract_main_text
from roadledger.llm.corpus import PAGES_SCHEMA
from roadledger.llm.markup import parse
from tests.compare import assert_rows_equal, rows_of, fetch_sql_rows
from tests.llm.samples import VOCABULARY, frame, prose, with_conflicting_columns

LAYOUTS = {
    "semantic": """
        <header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>
        {first}<div class="ad">{noise}</div><aside>{noise}</aside>{rest}<footer>{noise}</footer>
        <section id="comments">{comments}</section></article></main><footer>{noise}</footer>""",
    "named": """
        <div id="header">{menu}</div>{notice}<div class="layout has-sidebar"><div class="post">
        <h1>{title}</h1><div class="entry">{first}{rest}</div></div>
        <div class="sidebar"><p>{noise}</p></div></div>
        <div class="comment-list">{comments}</div>""",
    "meaningless": """
        <div class="q1">{menu}</div>{notice}<div class="zx"><h1>{title}</h1>{first}
        <div class="k">Join our club today and never miss a story.</div>{rest}{menu}</div>
        <div class="w">{comments}</div><div class="e">{noise}</div>""",
    "bare": """
        <div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div><div><p>{noise}</p></div>
        </div><div>{comments}</div><div><p>{legal}</p></div>""",
    "table": """
        <form><table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{noise}<tr><td>{legal}
        </table></form>""",
    "sections": """
        {menu}<div><h1>{title}</h1><section>{first}</section><section>{rest}</section></div>
        <div>{legal}</div>""",
    "divisions": """
        {menu}<div><h1>{title}</h1>{divisions}</div><div>{comments}</div><div>{legal}</div>""",
    "lead": """
        <main><h1>{title}</h1><div class="a">{first}</div><div class="b">{rest}</div></main>
        <div>{noise}</div>""",
    "subtitled": """
        <div><h1>Site</h1>{menu}</div><div class="c"><h2>{title}</h2>{first}{rest}</div>
        <div class="d">{comments}</div><div><p>{legal}</p></div>""",
}


def make_page(layout, seed):
    """Generate a page in the given layout and return its HTML and expected main text."""
    rng = random.Random(seed)

    def generate_text(max_words):
        return " ".join(prose(rng, rng.randint(max_words // 2, max_words)).split())

    title = generate_text(6)
    paragraphs = [generate_text(60) for _ in range(rng.randint(1, 5))]
    page = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
        divisions="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href='/'>{generate_text(2)}</a>" for _ in range(seed % 4 + 1)
        )
        + "</ul>",
        notice="<div class='n'>We are closed on Sunday.</div>" * (seed % 2),
        noise=generate_text(40),
        comments="".join(
            f"<div><h4>{generate_text(2)}</h4><p>{generate_text(24)}</p></div>"
            for _ in range(seed % 7)
        ),
        legal="Nothing here is advice. " * 40,
    )
    return page, " ".join([title, *paragraphs])


def induce_wrapper(*pages):
    return reduce(
        wrappers.generalize, (wrappers.build_pattern(parse(page)) for page in pages)
    )


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><h2>Ann</h2><dl><dt>Title<dd>One</dl>",
        "<h1>Books</h1><p>New</p><h2>Bo</h2><dl><dt>Title<dd>Two<dt>Title<dd>Three</dl>",
    ]
    expected = (
        "<#page><h1>#constant</> (<p>#constant</>)? <h2>#slot</> "
        "<dl>(<dt>#constant</> <dd>#slot</>)+</></>"
    )
    assert str(induce_wrapper(*pages)) == str(induce_wrapper(*pages[::-1])) == expected
    assert str(wrappers.loads(wrappers.dumps(induce_wrapper(*pages)))) == expected


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_extracts_all_layouts_across_partitions(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_BYTES", max_bytes)
    samples = {
        f"http://{name}.test/{i}": make_page(name, i)
        for i in range(14)
        for name in LAYOUTS
    }
    pages_df = frame(
        spark, [(0, url, page) for url, (page, _) in samples.items()], PAGES_SCHEMA
    )
    extracted_df = extraction.extract_text(
        pages_df, extraction.infer_wrappers(pages_df)
    )
    assert_rows_equal(
        extracted_df.select("url", "text"),
        [(url, text) for url, (_, text) in samples.items()],
    )


def test_removing_unmarked_boilerplate_requires_wrapper():
    pages = [make_page("meaningless", seed) for seed in range(5)]
    assert "Join our club" in extract_main_text(pages[0][0], None)
    assert (
        extract_main_text(pages[0][0], induce_wrapper(*(page for page, _ in pages)))
        == pages[0][1]
    )


def test_removes_boilerplate_at_end_of_large_template(spark):
    menus = "".join(
        f"<ul class='{word}'><li><a href='/'>{word}</a></ul>" for word in VOCABULARY
    )
    samples = [make_page("meaningless", seed) for seed in range(20)]
    pages_df = frame(
        spark,
        [(0, "http://a.test/", menus + page) for page, _ in samples],
        PAGES_SCHEMA,
    )
    assert len(list(induce_wrapper(menus).walk())) > 1000
    extracted_df = extraction.extract_text(
        pages_df, extraction.infer_wrappers(pages_df)
    )
    assert_rows_equal(extracted_df.select("text"), [(text,) for _, text in samples])


def test_boilerplate_only_page_yields_empty_text():
    render_page = "<div class=a>Welcome to the site.</div><div class=b>{}</div>".format
    pages = [render_page(text) for text in ("One story.", "Another story.", "")]
    assert [extract_main_text(page, induce_wrapper(*pages)) for page in pages[1:]] == [
        "Another story.",
        "",
    ]


@pytest.mark.parametrize("copies", [1, 5])
def test_extracts_text_from_site_with_one_distinct_page(copies):
    page, text = make_page("semantic", 3)
    assert extract_main_text(page, induce_wrapper(*[page] * copies)) == text


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<P>a&amp;b &lt;i&gt;\n\t&#x1F600;<br>un<b>bro</b>ken<P>1<2",
            "a&b <i> 😀 unbroken 1<2",
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><p title='a>b'>kept<!-- <p>no -->",
            "kept",
        ),
        (
            "<p>see <a href=x>this page</a> for more</p><p hidden>no</p>",
            "see this page for more",
        ),
        ("<p>one <span class=ad>no <span>no</span> no</span> two", "one two"),
        ("<nav><a href=x>Home</a></nav><footer>Imprint</footer>", ""),
        ("<article><p>Cut <b>short<a href='", "Cut short"),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article>",
            "a b c d e",
        ),
        (
            "<article><p>yes</p><article><p>a longer reply</p></article></article>",
            "yes",
        ),
        (
            "<article><p>yes</p><div><h3>2 Comments</h3><p>a longer reply</div></article>",
            "yes",
        ),
        ("<form><p>" + "all of the page " * 20, ""),
        (
            "<div class=post-header><h1>Title</h1></div><div><p>The text.</div>",
            "Title The text.",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(13),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page, induce_wrapper(page)) == text


def test_random_tag_soup_extracts_without_error_and_wrapper_round_trips():
    rng = random.Random(0)
    tags = [
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "div p li ul td a nav h1 article".split()
    ]
    pages = ["".join(rng.choices([*tags, *"abc<>&"], k=150)) for _ in range(200)]
    wrapper = wrappers.loads(wrappers.dumps(induce_wrapper(*pages)))
    assert str(wrapper) == str(induce_wrapper(*pages))
    assert all(isinstance(extract_main_text(page, wrapper), str) for page in pages)


@pytest.mark.parametrize("seed", range(10))
def test_inferred_wrapper_matches_all_input_pages_as_regex(seed):
    rng = random.Random(seed)
    for _ in range(100):
        heading_sequences = [
            rng.choices("123456", k=rng.randint(1, 5)) for _ in range(4)
        ]
        pages = [
            "".join(f"<h{n}>x</h{n}>" for n in levels) for levels in heading_sequences
        ]
        incremental = reduce(
            wrappers.absorb, map(parse, pages[1:]), induce_wrapper(pages[0])
        )
        merged = wrappers.generalize(
            induce_wrapper(*pages[:2]), induce_wrapper(*pages[2:])
        )
        for wrapper in (incremental, merged):
            regex = re.sub("<#page>|<h|>#constant|</>| ", "", str(wrapper))
            assert all(
                re.fullmatch(regex, "".join(levels)) for levels in heading_sequences
            )
            assert sorted(re.findall(r"\d", regex)) == sorted(
                set().union(*heading_sequences)
            )


def page_with_anchors(seed):
    """Generate a page from a fixed template, with unique ids and classes and random block order."""
    rng = random.Random(seed)
    blocks = [
        "<h2 id={0}>{1}</h2>",
        "<p>{1}</p>",
        "<ul class={0}><li>{1}</ul>",
        "<section id={0}><h3 id={0}>{1}</h3></section>",
    ]
    texts = ["-".join(rng.choices(VOCABULARY, k=3)) for _ in range(8)]
    body = "".join(rng.choice(blocks).format(text, text) for text in texts[1:])
    notice = "<div class=k>Join our club today and never miss a story.</div>"
    return (
        f"<div class=zx><h1 id={texts[0]}>{texts[0]}</h1>{notice}{body}</div>",
        " ".join(texts),
    )


def test_wrapper_size_converges_for_single_template():
    wrapper = induce_wrapper(page_with_anchors(0)[0])
    sizes = []
    for seeds in (range(1, 200), range(200, 20_000)):
        reduce(
            wrappers.absorb,
            (parse(page_with_anchors(seed)[0]) for seed in seeds),
            wrapper,
        )
        sizes.append(len(list(wrapper.walk())))
    assert sizes[0] == sizes[1] < 20
    assert all(
        extract_main_text(page, wrapper) == text
        for page, text in map(page_with_anchors, range(50))
    )


def assert_extracts_full_text(template, copies=1):
    """Render three pages with different `{}` values and assert only all-caps words are dropped."""
    pages = [
        template.replace("{}", f"{word} {word} is what it is about.") for word in "abc"
    ]
    wrapper = induce_wrapper(*pages * copies)
    for page in pages:
        words = re.sub("<[^>]*>", " ", page).split()
        assert extract_main_text(page, wrapper) == " ".join(
            word for word in words if not word.isupper()
        )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "inside",
    [
        "<h2>Ingredients</h2><ul><li>{}<li class=fixed>Salt</ul><h3>Method</h3><ol><li>{}</ol>",
        "<table><thead><tr><th>Weight<th>Price</thead><tr><td>{}<td class=unit>in euros</table>",
        "<div><div class=a>Cooking time</div><div class=b>{}</div></div><dl><dt>Serves<dd>{}</dl>",
        "<section id=binary-search><h2>Binary search</h2><p>{}</p></section>",
        "<section id=cookies><h2>Cookies</h2><p>{}</p></section><h2 id=social-history>{}</h2>",
        "<div class=side-effects><p>{}</p></div><div id=div-gpt-ad-7>BUY NOW</div>",
        "<pre><code>x <span class=hljs-comment>{}</span> <i class=comment>so</i></code></pre>",
        "<blockquote><a href=x>{}</a></blockquote><div><blockquote><a href=x>{}</a></div>",
        "<div class=share-this-x><a href=x>MAIL</a></div><div class=q>ADVERTISEMENT</div><p>{}</p>",
        "<h3>SEE ALSO</h3><ul><li><a href=x>ONE</a><li><a href=y>TWO</a></ul>",
        "<form><p>" + "SIGN HERE " * 99 + "<input></form>",
    ],
    ids=range(11),
)
def test_extracts_full_article_without_boilerplate(container, inside):
    article = f"<{container}><h1>{{}}</h1><p>{{}}</p>{inside}</{container}>"
    assert_extracts_full_text(f"<nav>MENU</nav>{article}<footer>LEGAL</footer>")


@pytest.mark.parametrize(
    "template",
    [
        "<h1>{}</h1><div class='content sidebar-left'><p>{}<p>{}</div><div class=sidebar>NO</div>",
        "<h1>{}</h1><div class=builder-widget-container><p>{}<p>{}</div>",
        "<div><h1>{}</h1><section id=a><p>{}<section><p>{}<p>{}</section></section><p>{}</div>",
        "<form><nav>MENU</nav><div><h2>{}</h2><p>{}</div><input></form>",
    ],
    ids=range(4),
)
def test_slots_take_precedence_over_enclosing_tag_and_class_names(template):
    assert_extracts_full_text(template, copies=3)


@pytest.mark.parametrize("depth", [5, 70, 5000])
def test_extraction_is_independent_of_nesting_depth(depth):
    page = "<nav>MENU</nav><article><h1>{}</h1><p>{}<div class=ad>BUY</div></article><footer>LEGAL"
    assert_extracts_full_text("<div>" * depth + page)


def test_duplicate_pages_do_not_turn_content_into_boilerplate():
    pages = [f"<h1>{word}</h1><p>All about {word}.</p>" for word in "abc"]
    duplicate_page = f"{pages[0]}<div class=box>This box is on just one page.</div>"
    assert extract_main_text(
        duplicate_page, induce_wrapper(*pages, *[duplicate_page] * 5)
    ).endswith("just one page.")


def test_page_texts_match_reference_on_sample_pages(spark, large_dir):
    expected = []
    for page_id, url, page in fetch_sql_rows(large_dir, "FROM pages"):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, large_dir), expected)


def test_handles_edge_case_rows(spark):
    paragraphs = [f"Paragraph {i}." for i in range(20_000)]
    rows = [(None, None, None), (1, "", ""), (2, "x", "plain"), (2, "x", "plain")]
    pages_df = with_conflicting_columns(
        frame(spark, [*rows, (3, "a://b", "<p>".join(paragraphs))], PAGES_SCHEMA)
    )
    extracted_df = extraction.extract_text(
        pages_df, extraction.infer_wrappers(pages_df)
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "plain"),
        (2, "plain"),
        (3, " ".join(paragraphs)),
    ]
    assert_rows_equal(extracted_df.select("page_id", "text"), expected)
    assert set(rows_of(extracted_df.select("wrapper", "_host"))) == {("clash", "clash")}
