"""Tests for CSV I/O, layers, journals, keyed tables and work folders."""

import gzip
from datetime import date
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest

from spendtrail import storage
from spendtrail.sources.csv_files import read_csv, write_csv
from spendtrail.sources.extracts import read_extract, read_extracts
from spendtrail.sources.journal import Journal, KeyedTable
from spendtrail.sources.layers import IncompleteLayerError, Layer
from spendtrail.sources.schemas import RECEIPTS
from spendtrail.sources.tables import read_staging_tables
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    Interrupted,
    assert_dataframes_equal,
    assert_rows_equal,
    make_df,
    count_scanned_rows,
    stopped_at,
    values,
)


def _write(path: Path, text: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    typed_row = {
        "d": date(2024, 2, 29),
        "m": "-0.001",
        "b": True,
        "x": 1e-7 / 3,
        "n": -(2**63),
    }
    df = make_df(
        spark,
        "first string, d date, m decimal(13,3), b boolean, x double, n bigint, last string",
        [
            {},
            typed_row,
            *({"first": text, "b": False, "last": text} for text in EDGE_CASE_STRINGS),
        ],
    )
    write_csv(df, str(tmp_path / "rows"))
    assert_dataframes_equal(read_csv(spark, str(tmp_path / "rows"), df.schema), df)


def test_csv_round_trip_preserves_nul_characters(spark, tmp_path):
    texts = [
        "".join(chars) for n in (1, 2, 3) for chars in product('\0"a,\n', repeat=n)
    ]
    df = make_df(
        spark, "first string, last string", [{"first": t, "last": t} for t in texts]
    )
    write_csv(df.coalesce(1), str(tmp_path / "rows"))
    assert values(read_csv(spark, str(tmp_path / "rows"), df.schema)) == list(
        zip(texts, texts)
    )


def test_csv_output_matches_expected_format(spark, tmp_path):
    df = make_df(
        spark, "d date, s string, b boolean", [{"d": date(2025, 3, 1), "b": True}]
    )
    write_csv(df, str(tmp_path / "rows"))
    assert [f.read_text() for f in tmp_path.glob("rows/*.csv")] == [
        "d,s,b\n2025-03-01,,True\n"
    ]


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    folder = tmp_path / "receipt_extract"
    _write(folder / "a.csv", "﻿ROW_NO,ZEILE,MENGE,REMARK\r\n7,0001,2.5,ignored\r\n")
    _write(folder / "b.csv.gz", 'menge,"Zeile",row_no\n4,0002,3\n')
    _write(folder / "c.csv", "")
    df = read_extract(spark, str(tmp_path), RECEIPTS).sort("row_no")
    expected = [(3, "0002", 4, None), (7, "0001", 2.5, None)]
    assert values(df, "row_no", "zeile", "menge", "budat") == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_long_header_after_many_blank_lines_is_not_truncated(spark, tmp_path, ending):
    extra_columns = [f"further_column_{n}" for n in range(600)]
    lines = [
        *[""] * 5_000,
        ",".join([*extra_columns, "row_no", "mblnr"]),
        "," * 600 + "7,a",
        "",
    ]
    _write(tmp_path / "receipt_extract.csv", ending.join(lines))
    assert values(read_extract(spark, str(tmp_path), RECEIPTS), "row_no", "mblnr") == [
        (7, "a")
    ]


def test_extract_is_read_from_all_matching_paths(spark, tmp_path):
    for row_no, name in enumerate(
        ["receipt_extract/a.csv", "receipt_extract.csv", "MSEG.csv"]
    ):
        _write(tmp_path / name, f"row_no\n{row_no}\n")
    assert sorted(values(read_extract(spark, str(tmp_path), RECEIPTS), "row_no")) == [
        0,
        1,
        2,
    ]


def test_quoted_crlf_is_preserved_with_crlf_line_endings(spark, tmp_path):
    lines = ["row_no,mblnr,zeile", '1,"a\r\nb",c', "", '2,d,"e\r\nf"', "3,g,", "4,,h"]
    _write(tmp_path / "receipt_extract.csv", "\r\n".join(lines))
    rows = values(read_extract(spark, str(tmp_path), RECEIPTS), "mblnr", "zeile")
    assert rows == [("a\r\nb", "c"), ("d", "e\r\nf"), ("g", None), (None, "h")]


# Each of these files is malformed on purpose.
@pytest.mark.parametrize(
    "first_row", ['1,"a,x', '1,a,"x', '1,"a"b,x', "1,a", "1,a,x,y"]
)
def test_malformed_record_fails_read_instead_of_merging_rows(
    spark, tmp_path, first_row
):
    _write(
        tmp_path / "receipt_extract.csv",
        f"row_no,mblnr,zeile\n{first_row}\n2,b,x\n3,c,x\n",
    )
    with pytest.raises(Exception, match="receipt_extract.csv"):
        read_extract(spark, str(tmp_path), RECEIPTS).select("row_no").collect()


def test_generated_row_numbers_follow_file_and_line_order(spark, tmp_path):
    folder = tmp_path / "receipt_extract"
    _write(
        folder / "night 2+ü.csv", "MBLNR\n" + "".join(f"{n}\n" for n in range(2, 499))
    )
    _write(folder / "night 1 [a] 100%.csv", "ZEILE,MBLNR\n1,0\n1,1\n")
    _write(folder / "night 3" / "a.csv", "MBLNR\n499\n")
    df = read_extract(spark, str(tmp_path), RECEIPTS)
    assert values(
        df.dropna(subset=["row_no", "extracted_on"]).sort("row_no"), "mblnr"
    ) == [str(n) for n in range(500)]


def test_unparseable_row_number_fails_load(spark, tmp_path):
    _write(tmp_path / "receipt_extract.csv", "row_no,mblnr\n1,a\n,b\n")
    with pytest.raises(Exception, match="no readable row_no"):
        read_extract(spark, str(tmp_path), RECEIPTS).collect()


def test_missing_extract_is_skipped_with_warning(spark, tmp_path, caplog):
    with pytest.raises(FileNotFoundError):
        read_extracts(spark, str(tmp_path))
    _write(tmp_path / "EBAN.csv", "BANFN\n1\n")
    assert list(read_extracts(spark, str(tmp_path))) == ["requisition_extract"]
    assert "order_extract is missing" in caplog.text


def test_layer_read_fails_until_rebuild_completes(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    schemas = {"old": "id bigint", "new": "id bigint"}
    with pytest.raises(Interrupted), layer.rebuilding(["old"], "monday"):
        layer.write("old", spark.range(1))
        raise Interrupted
    assert not layer.is_built_from("monday")
    with pytest.raises(IncompleteLayerError):
        layer.read_all(schemas)

    with layer.rebuilding(["new"], "tuesday"):
        layer.write("new", spark.range(2))
    assert list(layer.read_all(schemas)) == ["new"]
    assert spark.read.parquet(layer.path("old")).isEmpty()
    assert layer.is_built_from("tuesday") and not layer.is_built_from("monday")


def test_layer_overwrites_only_its_own_tables(spark, tmp_path):
    _write(tmp_path / "theirs" / "data.csv", "id\n1\n")
    layer = Layer(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        layer.write("theirs", spark.range(0))
    assert values(layer.read("theirs", "id bigint"), "id") == [1]
    assert [layer.store("ours", spark.range(n)).count() for n in (3, 2)] == [3, 2]


def test_journal_ignores_load_without_commit_marker(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "id bigint")
    journal.write(1, spark.range(1))
    with pytest.raises(Interrupted), stopped_at(storage, "write_text", lambda *_: True):
        journal.write(2, spark.range(5, 9))
    assert values(journal.read()) == [(0, 1)]
    journal.write(2, spark.range(1, 2))
    assert sorted(values(journal.read())) == [(0, 1), (1, 2)]


def test_journal_prunes_partitions_for_sparse_and_null_keys(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "belnr string", ranged_by="belnr")
    journal.write(
        1, spark.range(-1, 40_000).selectExpr("string(nullif(id, -1)) AS belnr")
    )
    pruned_df = journal.read(
        near=make_df(spark, "belnr string", [{"belnr": "5"}, {"belnr": "39999"}, {}])
    )
    scanned_partitions = {Path(file).parent.name for file in pruned_df.inputFiles()}
    assert scanned_partitions == {"key_range=-1", "key_range=0", "key_range=19"}
    assert pruned_df.count() == 1 + 2_000 + 2_000


def test_journal_compaction_limits_folders_scanned(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "id bigint", loads_per_fold=3)
    folder_counts = []
    for load_no in range(12):
        journal.write(load_no, spark.range(load_no, load_no + 1))
        folder_counts.append(
            len({Path(file).parents[1] for file in journal.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4]
    assert sorted(values(journal.read())) == [
        (load_no, load_no) for load_no in range(12)
    ]
    storage.write_text(spark, f"{tmp_path}/_LATEST", "")
    assert journal.latest() == 11


def test_table_access_does_not_modify_session_config(spark, odd_dir, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Layer(session, str(tmp_path)).store(
        "ekko", read_staging_tables(session, odd_dir)["ekko"]
    )
    assert session.conf.getAll == original_conf


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], loads_per_fold=2)
    loads = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"b": None, "c": 3},
        {None: 4},
        {"a": None},
    ]
    expected_state = {}
    for load in loads:
        rows = [{"k": k, "v": v, "is_absent": v is None} for k, v in load.items()]
        table.upsert(
            table.next_load_no(),
            make_df(spark, "k string, v int, is_absent boolean", rows),
        )
        expected_state |= load
        assert set(values(table.read())) == {
            (k, v) for k, v in expected_state.items() if v is not None
        }
    keys_df = make_df(spark, "k string", [{"k": "b"}, {}])
    assert set(values(table.lookup(keys_df, before=5))) == {
        ("b", None, True),
        (None, 4, False),
    }
    assert set(values(table.read(before=3))) == {("a", 2), ("b", 1), (None, 1)}


@pytest.mark.parametrize("loads_per_fold", [2, 8])
def test_non_key_lookup_returns_only_current_rows(spark, tmp_path, loads_per_fold):
    schema = "k string, owner string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], loads_per_fold)
    loads = [
        {"1": "a", "5000": "a", "9000": "b", None: "a", "": None, "7": "a"},
        {"1": "b", "5000": "gone", "9000": "a", None: "b", "7": "a"},
        {"1": "a", "9000": "b", None: None},
    ]
    owners_df = make_df(
        spark, "owner string", [{"owner": o} for o in ("a", "a", "gone", None)]
    )
    assert table.having(owners_df, "owner", before=1).isEmpty()
    expected_state = {}
    for load_no, load in enumerate(loads, start=1):
        rows = [
            {"k": k, "owner": o, "v": load_no, "is_absent": o == "gone"}
            for k, o in load.items()
        ]
        table.upsert(load_no, make_df(spark, f"{schema}, is_absent boolean", rows))
        expected_state |= {k: (k, owner, load_no) for k, owner in load.items()}
        expected = [row for row in expected_state.values() if row[1] in ("a", None)]
        assert_rows_equal(
            values(table.having(owners_df, "owner", before=load_no + 1)), expected
        )
    assert table.having(owners_df.limit(0), "owner", before=4).isEmpty()


def test_non_key_lookup_scans_history_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, owner bigint", ["id"])
    table.upsert(1, spark.range(10_000).selectExpr("id", "id % 1000 AS owner"))
    table.upsert(2, spark.range(1).selectExpr("id", "5 AS owner"))
    owners_df = spark.range(1).toDF("owner")
    matched_ids = []

    def run_lookup():
        matched_ids.extend(values(table.having(owners_df, "owner", before=3), "id"))

    assert 10_000 <= count_scanned_rows(spark, run_lookup) < 11_000
    assert sorted(matched_ids) == list(range(1000, 10_000, 1000))


def test_scratch_scope_cleans_up_only_its_own_temporary_data(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark) as retain:
        retained_df = retain(spark.range(4))
        output_dir = storage.make_work_folder(spark, "output")
        scratch_file = storage.materialize(spark.range(3)).inputFiles()[0]
        assert storage.exists(spark, scratch_file)
    assert not storage.exists(spark, scratch_file)
    assert storage.exists(spark, output_dir) and (
        outer_df.count(),
        retained_df.count(),
    ) == (3, 4)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert storage.get_shared_folder(session) == "hdfs:///shared"
