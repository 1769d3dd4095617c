"""Tests comparing record extraction with an HTMLParser-built tree on synthetic malformed HTML."""

import random
import time
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tests.support import collect_sorted
from wildclime.schemas import ANOMALY_PAGES
from wildclime.sources.markup import Field, Selector, extract_html_records
from wildclime.sources.pages import parse_anomaly_table_rows

HTML_FRAGMENTS = [
    *[
        '<li class="r">',
        "<LI CLASS='x\tr'>",
        "<li class=r>",
        '<li class="rr">',
        "</li>",
        "</LI >",
    ],
    *[
        '<a title="1 > 0">',
        "<a\ntitle = 'it&#39;s'>",
        "<a title>",
        "<a href=/x/>",
        "</a>",
        "<a/>",
    ],
    *[
        "<a data-title=\"title='no'\">",
        "<b>",
        "</b>",
        "<ul>",
        "</ul>",
        "<br>",
        "<br/>",
        "</br>",
    ],
    *[
        '<!-- <li class="r"> -->',
        "<script>'</a><a>'</script>",
        "<style>a > b {}</style>",
        "<?x?>",
    ],
    *["text", " ", "&amp;lt;", "&eacute;&#x1F426;", "1 < 2", "R & D", '"'],
]


class ReferenceTreeParser(HTMLParser):
    """Build a ``(tag, attributes, children)`` tree. End tags close the nearest matching element."""

    def __init__(self, page):
        super().__init__()
        self.path = [(None, {}, [])]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = (tag, {name: value or "" for name, value in attrs}, [])
        self.path[-1][2].append(element)
        if tag != "br":
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [depth for depth, element in enumerate(self.path) if element[0] == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1][0] not in ("script", "style"):
            self.path[-1][2].append(data)


def is_record(node):
    return node[0] == "li" and "r" in node[1].get("class", "").split()


def descendants(element, recurse_into_records):
    for child in element[2]:
        yield child
        if isinstance(child, tuple) and (recurse_into_records or not is_record(child)):
            yield from descendants(child, recurse_into_records)


def expected_records(page):
    for record in filter(
        is_record, descendants(ReferenceTreeParser(page).path[0], True)
    ):
        links = [
            n
            for n in descendants(record, False)
            if isinstance(n, tuple) and n[0] == "a"
        ]
        texts = [
            "".join(n for n in descendants(a, False) if isinstance(n, str))
            for a in links
        ]
        yield (texts[0], links[-1][1].get("title")) if links else (None, None)


def test_extracted_records_match_reference_parser(frame):
    rng = random.Random(1)
    pages = ["".join(rng.choices(HTML_FRAGMENTS, k=40)) for _ in range(2000)]
    fields = {"text": Field(Selector("a")), "title": Field(Selector("a"), -1, "title")}
    records_col = extract_html_records(F.col("html"), Selector("li", "r"), fields)
    actual = collect_sorted(
        frame("id int, html string", enumerate(pages)).select("id", records_col)
    )
    assert actual == [
        (page_id, list(expected_records(page))) for page_id, page in enumerate(pages)
    ]


def test_unmatched_end_tags_do_not_scan_the_open_tag_stack(frame):
    page = '<tr role="row"><td><a>2020</a></td></p>' * 60_000
    pages_df = frame(ANOMALY_PAGES, [(1, "", "globe", page)])
    start_time = time.perf_counter()
    assert parse_anomaly_table_rows(pages_df).count() == 59_999
    assert time.perf_counter() - start_time < 20
