"""Tests that byte-range reads match whole-document reads. Malformed inputs are synthetic."""

import json
import random

import pytest

from tests.support import item, collect_sorted, collect_stage_metrics
from wildclime import schemas
from wildclime.plans import region_store
from wildclime.sources.documents import read_documents, split_documents
from wildclime.sources.files import FILES, read_files
from wildclime.sources.forecasts import cache_file_entries
from wildclime.sources.snapshots import anomaly_entries, species_entries

ENTRY = '["globe", "2020", "1"]'
MALFORMED_DOCUMENTS = [
    *(
        f"[{ENTRY},{ENTRY}{suffix}"
        for suffix in (",]", "],", "}", "] x", "", f"],[{ENTRY},{ENTRY}]")
    ),
    *(
        f"{prefix}{ENTRY},{ENTRY}]"
        for prefix in ("[,", "\ufeff[", "x[", "{", '["', f"[{ENTRY},,")
    ),
    f"[{ENTRY},{' ' * 90},{ENTRY}]",
    f'[{ENTRY},"\\,",{ENTRY}]',
    " " * 90,
]
VALID_DOCUMENTS = [
    f" \n[{' ' * 90}] ",
    f"[{ENTRY} ,\n 7,null, [[1,2],{{}}],{ENTRY}\n]\n",
]


def random_special_chars(rng):
    return "".join(rng.choices('ab,,""\\\\[]{} é𝓠\n', k=rng.choice([0, 3, 8, 120])))


def documents(kind, count):
    """Generate valid documents with JSON syntax characters inside their strings.

    Also include a copy of each with one such character removed, and the fixed edge cases.
    """
    rng = random.Random(kind)
    make_document = {
        "anomalies": lambda: [
            [random_special_chars(rng) for _ in range(size)] for size in [3, 3, 2] * 3
        ],
        "species": lambda: {
            random_special_chars(rng): {
                "Location": random_special_chars(rng),
                1: [1, {}],
            }
            for _ in range(9)
        },
        "cache": lambda: {
            f"{n}_5": [item(1, Link=random_special_chars(rng)), item(2)]
            for n in range(4)
        },
    }[kind]
    texts = [
        json.dumps(make_document(), ensure_ascii=False, indent=n % 2 or None)
        for n in range(count)
    ]
    drop_positions = (
        rng.choice([n for n, c in enumerate(text) if c in '"[]{},\\']) for text in texts
    )
    return (
        texts
        + [text[:pos] + text[pos + 1 :] for text, pos in zip(texts, drop_positions)]
        + MALFORMED_DOCUMENTS
        + VALID_DOCUMENTS
    )


@pytest.mark.parametrize("range_bytes", [1, 70])
@pytest.mark.parametrize(
    "kind, parse",
    [
        ("anomalies", anomaly_entries),
        ("species", species_entries),
        ("cache", cache_file_entries),
    ],
)
def test_splitting_preserves_entries_order_and_rejects(frame, kind, parse, range_bytes):
    files_df = frame(FILES, enumerate([None, "", "[]", *documents(kind, 25)]))
    splits_df = split_documents(files_df, range_bytes)
    assert splits_df.where("piece > 2").count() > 25
    assert collect_sorted(parse(splits_df).drop("text")) == collect_sorted(
        parse(files_df).drop("text")
    )


def test_byte_range_reads_match_whole_file_reads(spark, tmp_path):
    contents = [text.encode() for text in documents("anomalies", 1)]
    contents += [b"[]", f'[{ENTRY}, {ENTRY}, "?"]'.encode().replace(b"?", b"\xff")]
    for index, content in enumerate(contents):
        (tmp_path / f"file {index}%.json").write_bytes(content)
    splits_df = read_documents(spark, str(tmp_path), range_bytes=40)
    expected_df = anomaly_entries(read_files(spark, str(tmp_path))).drop("text")
    assert collect_sorted(anomaly_entries(splits_df).drop("text")) == collect_sorted(
        expected_df
    )
    assert expected_df.where("reason = 'corrupt_file'").count() > len(
        MALFORMED_DOCUMENTS
    )


def test_large_file_is_read_in_parallel_and_loaded_in_order(spark, tmp_path, store):
    records = [["globe", str(1000 + n % 9000), str(n)] for n in range(30_000)]
    path, results = tmp_path / "snapshot.json", []
    path.write_text(json.dumps(records))
    task_counts = collect_stage_metrics(
        spark,
        lambda: results.append(read_documents(spark, str(path), range_bytes=50_000)),
        "numTasks",
    )
    split_sizes = [len(row.content) for row in results[0].collect()]
    assert max(task_counts) >= len(split_sizes) > 15 and max(split_sizes) < 50_100
    region_store.load_anomaly_files(store, results[0])
    facts = collect_sorted(store.read(schemas.YEARLY_ANOMALIES), "id", "anomaly")
    assert facts == [(n + 1, n) for n in range(30_000)]
