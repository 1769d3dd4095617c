"""Test HTML extraction and its downstream jobs. The malformed markup is synthetic."""

import html
import re
import shutil
from collections import Counter
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.support import (
    assert_same_rows,
    card,
    collect_sorted,
    run_sql,
    table_row,
    write_tables,
)
from wildclime import schemas
from wildclime.plans.scraping import scrape_anomalies, scrape_species
from wildclime.queries import pages as page_queries
from wildclime.queries import shared_sql
from wildclime.queries.climate_sql import LOAD_CLIMATE
from wildclime.sources.pages import parse_species_cards
from wildclime.vocabulary import ASSESSED_CATEGORIES, REGIONS


def test_parse_species_cards_handles_malformed_markup(frame):
    page = f"""
        <script>var template = '{card("in script")}';</script><!-- {card("in comment")} -->
        <![unknown]><li class="list-results__item-promo">not a card</li>
        <LI data-note="a > b" CLASS='new list-results__item'>
          <ul><li>nested item</li></ul><img src=x>
          <p class="list-results__subtitle">fauna</p>
          <h2 class=list-results__title>&nbsp;Tom&#x27;s <b>&lt;Wren&gt;</b><script>x</script></h2>
          <h2 class="list-results__title">second title</h2>
          <p class="latin list-results__subtitle">\n<i>Avis</i> un&aacute; </p>
          <span class="species-population"><span class="arrow"></span>Stable</span>
          <a data-title="no" class="species-category" title=" Extinct ">EX</a>
          <span class="species-assessment"> Rift,Lake, Global </span>
        </LI>
        <li class="list-results__item"><h2 class="list-results__title">
        {card("Mus unus", "", category="")}
    """
    cards_df = parse_species_cards(
        frame(schemas.SPECIES_PAGES, [(7, "", page), (8, "", None), (9, "", "")])
    )
    assert collect_sorted(cards_df) == [
        (7, 1, "Avis uná", "Tom's <Wren>", "Stable", " Extinct ", "Rift,Lake", None),
        (7, 2, None, "", None, None, None, "scientific_name"),
        (7, 3, "Mus unus", "", "Stable", "", "Global", None),
    ]


def test_species_deduplication_keeps_first_position_and_last_complete_card(
    store, frame, tmp_path
):
    incomplete_card = card("A", "third").replace(' title="Vulnerable"', "")
    pages = [
        (2, "", card("A", "second") + incomplete_card),
        (1, "", card("A", "first") + card("B")),
    ]
    snapshot_df = scrape_species(
        store, frame(schemas.SPECIES_PAGES, pages), str(tmp_path / "out")
    )
    columns = ("src_pos", "scientific_name", "common_name")
    assert collect_sorted(snapshot_df, *columns) == [
        (0, "A", "second"),
        (1, "B", "Sample"),
    ]
    rejected_df = store.read(schemas.REJECTED_CARDS)
    assert collect_sorted(rejected_df, "page_id", "card_pos", "reason") == [
        (2, 2, "red_list_category")
    ]


def test_rejected_table_rows_count_toward_row_position(store, frame, tmp_path):
    page = (
        table_row("header", "skipped")
        + '<tr role="row"><td>2024</td><td data-sortval="1"></td></tr>'
        + '<tr role="row"><td><a>2023</a></td></tr>'
        + '<tr><td><a>no role</a></td><td data-sortval="1"></td></tr>'
        + '<tr role="row"><td><a> 20<b>22</b></a><td>no attribute, no end tags'
        + table_row(2021, "&minus;0.5")
    )
    pages_df = frame(schemas.ANOMALY_PAGES, [(1, "", "globe", page)])
    assert collect_sorted(scrape_anomalies(store, pages_df, str(tmp_path / "out"))) == [
        (0, 1, 3, "globe", " 2022", None),
        (1, 1, 4, "globe", "2021", "−0.5"),
    ]
    rejected_df = store.read(schemas.REJECTED_TABLE_ROWS)
    assert collect_sorted(rejected_df, "row_pos", "reason") == [
        (1, "no_year_link"),
        (2, "no_value_cell"),
    ]


def parse_as_xml(page):
    """Parse a page as XML for cross-checking; the sample pages are well-formed enough for this."""
    text = re.sub(
        r"(?s)<!DOCTYPE.*?>|<script.*?</script>|<(meta|img|br)\b.*?>", "", page or ""
    )
    return ElementTree.fromstring(
        f"<page>{text.replace('&nbsp;', html.unescape('&nbsp;'))}</page>"
    )


def text_content(element):
    return "".join(element.itertext())


def find_by_class(parent, tag, css_class):
    return [
        element
        for element in parent.iter(tag)
        if css_class in element.get("class", "").split()
    ]


def extract_card_values(element):
    def get_text(tag, css_class, index=0):
        matches = find_by_class(element, tag, css_class)
        return text_content(matches[index]).strip() if matches else None

    links = find_by_class(element, "a", "species-category")
    scopes = get_text("span", "species-assessment")
    return {
        "scientific_name": get_text("p", "list-results__subtitle", -1),
        "common_name": get_text("h2", "list-results__title"),
        "population_status": get_text("span", "species-population"),
        "red_list_category": links[0].get("title") if links else None,
        "scope": scopes and scopes.partition(", ")[0],
    }


def expected_cards(data_dir):
    for page_id, page in run_sql(
        data_dir, "SELECT page_id, html FROM species_pages ORDER BY 1"
    )[1]:
        for pos, element in enumerate(
            find_by_class(parse_as_xml(page), "li", "list-results__item"), 1
        ):
            values = extract_card_values(element)
            missing_field = next(
                (name for name, value in values.items() if value is None), None
            )
            yield page_id, pos, *values.values(), missing_field


def expected_listings(data_dir):
    complete_cards = {
        row[2]: row[2:-1] for row in expected_cards(data_dir) if row[-1] is None
    }
    return [(pos, *values) for pos, values in enumerate(complete_cards.values())]


def expected_anomalies(data_dir):
    _, pages = run_sql(
        data_dir, "SELECT page_id, region, html FROM anomaly_pages ORDER BY 1"
    )
    complete_rows = [
        (
            page_id,
            pos,
            region,
            text_content(row.find(".//a")),
            row.find("td[2]").get("data-sortval"),
        )
        for page_id, region, page in pages
        for pos, row in enumerate(parse_as_xml(page).iterfind(".//tr[@role='row']"))
        if pos and None not in (row.find(".//a"), row.find("td[2]"))
    ]
    return [(pos, *row) for pos, row in enumerate(complete_rows)]


@pytest.fixture(scope="module")
def scraped_dir(medium_dir, tmp_path_factory):
    """Return a directory of sample tables, with records parsed from their pages as load input."""
    output_dir = tmp_path_factory.mktemp("scraped")
    for name in ("locations", "area_cities", "climate", "forecast_responses"):
        shutil.copy(Path(medium_dir, f"{name}.parquet"), output_dir)
    records = {
        schemas.SPECIES_RECORDS: expected_listings(medium_dir),
        schemas.ANOMALY_RECORDS: [
            (row[0], *row[3:]) for row in expected_anomalies(medium_dir)
        ],
    }
    return write_tables(output_dir, records)


@pytest.mark.parametrize(
    "query, expected",
    [
        (page_queries.extract_species_cards, expected_cards),
        (page_queries.scrape_species_snapshot, expected_listings),
        (page_queries.scrape_anomaly_snapshot, expected_anomalies),
    ],
)
def test_extraction_matches_xml_parser(spark, medium_dir, query, expected):
    assert_same_rows(query(spark, medium_dir).collect(), expected(medium_dir))


def test_pages_to_category_matrix_end_to_end(spark, medium_dir):
    counts = Counter()
    for *_, category, scope in expected_listings(medium_dir):
        matches = [
            region for region in REGIONS if re.search(" *".join(region), scope, re.I)
        ]
        counts[matches[0] if matches else "globe", category] += 1
    expected = [
        (
            row_no,
            region,
            *(counts[region, category] for category in ASSESSED_CATEGORIES),
        )
        for row_no, region in enumerate(sorted(REGIONS), 1)
    ]
    assert (
        collect_sorted(page_queries.pages_to_category_matrix(spark, medium_dir))
        == expected
    )


def test_pages_to_recent_anomaly_end_to_end(spark, medium_dir, scraped_dir):
    statement = f"""
        SELECT location_id, count(added),
            avg(temp_anomaly) FILTER (year >= 2020 AND added IS NULL),
            avg(temp_anomaly) FILTER (year >= 2020)
        FROM (FROM climate UNION ALL BY NAME SELECT *, true AS added FROM ({LOAD_CLIMATE}))
        GROUP BY ALL"""
    result_df = page_queries.pages_to_recent_anomaly(spark, medium_dir)
    assert_same_rows(result_df.collect(), run_sql(scraped_dir, statement)[1])


def test_pages_to_latest_weather_end_to_end(spark, medium_dir, scraped_dir):
    statement = f"""
        WITH {shared_sql.FORECASTS}, {shared_sql.MEMBERS}, {shared_sql.LOCATION_LISTINGS},
        species AS (SELECT *, src_pos AS id FROM first_listings), weather AS (FROM first_forecasts)
        {shared_sql.latest_weather_sql()}"""
    result_df = page_queries.pages_to_latest_weather(spark, medium_dir)
    assert_same_rows(result_df.collect(), run_sql(scraped_dir, statement)[1])
