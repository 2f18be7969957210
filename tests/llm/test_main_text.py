"""Tests for wrapper inference and article extraction. All sites and their content are synthetic."""

import html
import random
import re
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from crowdside.llm import queries
from crowdside.llm.main_text import extract_main_text, infer_wrappers
from crowdside.llm.page_tokens import TEXT, Page
from crowdside.llm.wrappers import (
    expression,
    generalise,
    match,
    serialize_wrapper,
    deserialize_wrapper,
    induce_page_wrapper,
)
from tests.llm.corpora import random_text
from tests.support import create_df, load, get_executed_plan, collect_sorted_values

SCHEMA = "page_id long, url string, html string"

# Page templates. Only the first two mark their sections with semantic tags or class names.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}</header>"
        "{first}<div class='ad'>{other}</div>{second}<footer>{other}</footer></article>"
        "<section id=comments>{comments}</section></main><aside><p>{other}</p></aside>"
        "<form><label>Mail</label><input><p>{other}</p></form><footer>{legal}</footer>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div class=cookieNotice>{other}</div>"
        "<div id=menu>{menu}</div>"
        "<div class='post post-{serial}'>{title}<div class=entry-content>{first}{second}</div>"
        "</div><div class=sidebar><p>{other}</div><div class=comments>{comments}</div></div></form>"
    ),
    "meaningless": (
        "<div class=x1>{menu}</div><div class=x2><p>{notice}</p></div><div class=x3><div class=x4>"
        "{title}{first}<div class=x5>{offer}</div>{second}<div class=x6>{comments}</div></div>"
        "<div class=x7><h3>More</h3><p>{other}</p><p>{other}</p></div></div>"
        "<div class=x8>{legal}</div>"
    ),
    "anonymous": (
        "<div>{menu}</div><div><p>{notice}</p></div><div>{title}</div><div>{first}{second}</div>"
        "<div>{comments}</div><div><p>{legal}</p></div>"
    ),
    "table": (
        "<table><tr><td>{notice}<tr><td>{menu}<td>{title}{first}{second}<td><p>{offer}"
        "<tr><td>{legal}</table>"
    ),
    "split": (
        "<div class=a>{menu}</div><div class=b>{title}<div class=c>{first}</div><div class=d>"
        "<p>Paid</p><div>{other}</div></div><div class=c>{second}</div></div>"
        "<div class=e>{comments}</div><div class=f>{legal}</div>"
    ),
}


def make_article_page(rng, layout):
    """Return the HTML of a random page in the given layout and its expected article text."""
    blocks = []

    def make_block(tag, n_words):
        blocks.append(f"{random_text(rng, words=n_words)} & <{rng.getrandbits(20):x}>")
        first, *rest = html.escape(blocks[-1]).split(" ")
        return f"<{tag}><a href='/x'>{first}</a>\n <b>{' '.join(rest)}</b></{tag}>"

    def make_paragraphs():
        builders = [
            lambda: make_block("p", rng.randint(8, 60)),
            lambda: make_block("h2", 4) + make_block("p", 30),
            lambda: f"<ul>{make_block('li', 9)}{make_block('li', 9)}</ul>",
            lambda: f"<blockquote>{make_block('p', 20)}</blockquote>",
            lambda: f"<table><tr>{make_block('td', 6)}{make_block('td', 6)}</tr></table>",
        ]
        return make_block("p", 30) + "".join(
            build() for build in rng.choices(builders, k=rng.randint(1, 4))
        )

    comments = [
        f"<div class=k><div class=w>{random_text(rng, words=1)}</div><p>{random_text(rng, words=70)}</p></div>"
        for _ in range(rng.randint(0, 6))
    ]
    links = "".join(
        f"<li><a href=/>{word}</a>" for word in random_text(rng, words=6).split()
    )
    markup = LAYOUTS[layout].format(
        title=make_block("h1", 5),
        first=make_paragraphs(),
        second=make_paragraphs(),
        menu=f"<ul>{links}</ul>",
        comments=f"<h3>{len(comments)} voices</h3>{''.join(comments)}",
        notice="We remember your visit in order to serve you better. " * 3,
        offer=rng.choice(["Buy boots now.", "Cheap flights to anywhere."]),
        legal=f"&copy; {rng.randint(2001, 2020)} Example",
        other=random_text(rng, words=25),
        serial=rng.randint(1000, 9999),
    )
    head = (
        "<!DOCTYPE html><title>T</title><style>p{}</style><script>s='</p><p>x'</script>"
    )
    return head + markup, "\n\n".join(blocks)


def make_sites(seed, page_counts):
    """Return page rows and expected article texts, with one host per layout and page count."""
    rng = random.Random(seed)
    hosts = [
        (layout, n_pages)
        for layout in LAYOUTS
        for n_pages in page_counts
        for _ in range(n_pages)
    ]
    pages = [
        (f"https://{layout}-{n_pages}.example/", *make_article_page(rng, layout))
        for layout, n_pages in hosts
    ]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(pages)]
    return rows, [(page_id, text) for page_id, (_, _, text) in enumerate(pages)]


def infer_reference_wrapper(*pages):
    return reduce(generalise, (induce_page_wrapper(Page(markup)) for markup in pages))


def spelt_out(token):
    if token.blocks:
        return TEXT * token.times
    opening_tag = f"{token.key.tag} {token.key.name}".rstrip()
    return (
        f"<{opening_tag}>{''.join(map(spelt_out, token.parts))}</{token.key.tag}>"
        * token.times
    )


def test_mismatches_become_optional_and_repeated_groups():
    page_a = "<div>a</div><div>b</div><h1>c</h1><ul><li>d</ul>"
    page_b = "<div>a</div><div>e</div><ul><li>f<li>g</ul><p class=note>h"
    assert expression(infer_reference_wrapper(page_a, page_b)) == (
        "<body><div>#text</div><div>#text</div>(<h1>#text</h1>)?<ul>(<li>#text</li>)+</ul>"
        "(<p note>#text</p>)?</body>"
    )
    assert expression(infer_reference_wrapper(page_a, "<div>a</div>")).startswith(
        "<body>(<div>#text</div>)+(<h1>"
    )
    assert (
        match(infer_reference_wrapper(page_a, page_b), Page("<h1>c</h1>").root) is None
    )


@pytest.mark.parametrize("names", [2, 300])
def test_wrapper_matches_all_training_pages(names):
    rng = random.Random(names)
    tags = "<p> </p> <div> </div> </div> <ul> <li> </ul> <h2> </h2> <br><br> <td> x y z".split()
    for _ in range(300 if names == 2 else 15):
        divs = [f"<div class=n{i}><p>x</div>" for i in range(names)]
        fragments = tags * (1 + names // 100) + divs
        lengths = rng.choices(range(60), k=rng.randint(1, 9))
        pages = ["".join(rng.choices(fragments, k=length)) for length in lengths]
        wrapper = deserialize_wrapper(
            serialize_wrapper(infer_reference_wrapper(*pages))
        )
        for page in map(Page, pages):
            blocks = [
                block
                for _, matched_blocks in match(wrapper, page.root)
                for block in matched_blocks
            ]
            assert blocks == list(range(len(page.texts)))
        if names == 2:
            token_streams = pa.array(spelt_out(Page(markup).root) for markup in pages)
            assert all(
                pc.match_substring_regex(
                    token_streams, f"^{expression(wrapper)}$"
                ).to_pylist()
            )


def test_wrapper_stays_small_when_class_names_are_unique_per_page():
    pages = (
        f"<div class=a{n}><div class=b{n}><p>text {n}</div></div>" for n in range(400)
    )
    assert len(expression(infer_reference_wrapper(*pages))) < 200


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<P>a\n <B>b</B>c&nbsp;&amp;lt; &#x41;&#66", ["a bc &lt; AB"]),
        ("1 < 2<br>d<br> <br>e", ["1 < 2 d", "e"]),
        (
            "<p title='a>b'>x<!-- <p>y -->z<script>a</p></script ><p>cut &am",
            ["xz", "cut &am"],
        ),
        (
            "<p>a<button>b<i>c</i></button>d<span hidden>e<span>f</span>g</span>h",
            ["adh"],
        ),
        (
            "<div style='display: none'><p>a</div><p>b<select><option>c</p>d<!-- e",
            ["b", "d"],
        ),
        ("&#" + "9" * 5000 + ";<p", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_extracts_text_from_malformed_html(markup, texts):
    assert Page(markup).texts == texts


def test_extracts_exact_articles_without_shuffling_pages(spark):
    rows, expected = make_sites(0, [8, 30])
    result = extract_main_text(create_df(spark, SCHEMA, rows))
    assert (
        collect_sorted_values(result.where("fits_wrapper"), "page_id", "text")
        == expected
    )
    assert "hashpartitioning" not in get_executed_plan(result)


def test_single_page_host_relies_on_markup_and_keeps_unmarked_ads(spark):
    rows, expected = make_sites(1, [1])
    actual = collect_sorted_values(
        extract_main_text(create_df(spark, SCHEMA, rows)), "page_id", "text"
    )
    assert actual[:2] == expected[:2]
    assert re.search("boots|flights", actual[2][1])


def test_wrappers_are_independent_of_partitioning_and_apply_to_new_pages(spark):
    pages_df = create_df(spark, SCHEMA, make_sites(2, [12])[0])
    wrappers, repartitioned_wrappers = (
        infer_wrappers(pages_df.repartition(n_partitions)) for n_partitions in (1, 5)
    )
    columns = ("host", "n_pages", "expression", "wrapper")
    assert collect_sorted_values(wrappers, *columns) == collect_sorted_values(
        repartitioned_wrappers, *columns
    )

    rows, expected = make_sites(3, [12])
    modified_rows = [
        (page_id, url, f"<menu>New</menu>{markup}") for page_id, url, markup in rows
    ]
    result = extract_main_text(create_df(spark, SCHEMA, modified_rows), wrappers)
    assert (
        collect_sorted_values(result.where("NOT fits_wrapper"), "page_id", "text")
        == expected
    )


def test_wrapper_join_spreads_skewed_host_of_duplicates_across_partitions(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows, expected = make_sites(4, [8])
    source_row = rows[2 * 8]
    duplicates = [(page_id, *source_row[1:]) for page_id in range(1000, 1600)]
    pages_df = create_df(spark, SCHEMA, rows + duplicates).withColumn(
        "salt", F.create_map(F.lit(1), F.lit(2))
    )
    result = extract_main_text(pages_df, broadcast_bytes=0).withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_values(result, "page_id", "text", "task")
    expected += [(page_id, expected[source_row[0]][1]) for page_id, _, _ in duplicates]
    assert [row[:2] for row in actual] == expected
    partition_ids = [partition_id for _, _, partition_id in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    paragraphs = [f"paragraph {i}" for i in range(30_000)]
    cases = [
        ((1, None, None), ""),
        ((2, "http://a.example/", ""), ""),
        ((3, "http://a.example/", "<nav>Home</nav><footer>Legal</footer>"), ""),
        ((None, "no host", "just text"), "just text"),
        *[((4, "http://b.example/", "<h1>Same</h1><p>Twice."), "Same\n\nTwice.")] * 2,
        (
            (5, "http://c.example/", "".join(f"<p>{text}" for text in paragraphs)),
            "\n\n".join(paragraphs),
        ),
        ((6, "http://d.example/", "<div>" * 5000 + "<p>deep<p>down"), "deep\n\ndown"),
        (
            (7, "http://e.example/", "<div class=a>one</div><div class=b>two</div>"),
            "one",
        ),
    ]
    extra_columns = {
        name: F.lit("extra") for name in ("Text", "host", "wrapper", "page", "a.b")
    }
    result, empty_result = (
        extract_main_text(
            create_df(spark, SCHEMA, [row for row, _ in input_cases]).withColumns(
                extra_columns
            )
        )
        for input_cases in (cases, [])
    )
    expected = [{"page_id": row[0], "text": text} for row, text in cases]
    assert collect_sorted_values(result, "page_id", "text") == collect_sorted_values(
        expected, "page_id", "text"
    )
    assert set(collect_sorted_values(result, "host", "wrapper", "page", "a.b")) == {
        ("extra",) * 4
    }
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


def test_html_extraction_query_returns_article_text_of_supplied_pages(spark, supplied):
    def extract_article(markup):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        return text, len(text)

    expected = sorted(
        (row["page_id"], *extract_article(row["html"]))
        for row in load(supplied, "pages")
    )
    result = queries.html_extraction(spark, supplied)
    assert collect_sorted_values(result, "page_id", "text", "n_chars") == expected
