"""Tests for file I/O, stored tables and the shared workspace directory. All records are synthetic."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import workspace
from riskloom.operators.columns import create_local_df
from riskloom.plans import distributions, ingestion, ingestion_sql, quality
from riskloom.session import spark_settings
from riskloom.sources import files, formats
from riskloom.sources.deliveries import DeliveryStore
from riskloom.sources.schemas import FEED_SCHEMAS
from riskloom.sources.stored import AppendOnlyTables, KeyedTable
from riskloom.sources.tables import read_table
from tests import awkward_data
from tests.helpers import (
    Stop,
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    fail_before_commit,
)

KEY_VALUE_SCHEMA = "key string, value long"
DELIVERIES_SCHEMA = "file_id long, feed string, file_name string, csv_text string"


class TestCsvFiles:
    def test_round_trip_preserves_special_characters(self, spark, tmp_path):
        characters = 'é ,"\\\n\r\t#\0'
        texts = [
            None,
            *(
                "".join(text)
                for length in range(4)
                for text in product(characters, repeat=length)
            ),
        ]
        rows = [(text, text, text) for text in texts]
        df = create_local_df(spark, rows, "a string, b string, c string")
        path = str(tmp_path)
        formats.write_csv(df.coalesce(1), path)
        assert collect_rows(formats.read_csv(spark, path, df.schema)) == rows

    def test_round_trip_preserves_numbers_and_timestamps(self, spark, tmp_path):
        rows = [
            (0.1 + 0.2, -(2**63), datetime(9999, 12, 31, 23, 59), True),
            (5e-324, None, datetime(1, 1, 1), None),
        ]
        df = create_local_df(
            spark, rows, "x double, n long, at timestamp_ntz, flag boolean"
        )
        formats.write_csv(df.limit(1), str(tmp_path))
        formats.write_csv(df, str(tmp_path))
        assert_same_rows(
            collect_rows(formats.read_csv(spark, str(tmp_path), df.schema)),
            rows,
            tolerance=0,
        )

    def test_output_is_compressed_and_readable_by_duckdb(self, spark, tmp_path):
        df = spark.range(0, 5_000, 1, 1).withColumn(
            "sector", F.lit("Commerce et services")
        )
        formats.write_csv(df, str(tmp_path))
        (part_file,) = tmp_path.glob("part-*")
        assert part_file.stat().st_size < 5_000 * 8
        assert_same_table(duckdb.read_csv(str(part_file)).to_arrow_table(), df)

    def test_infers_types_without_schema(self, spark, tmp_path):
        (tmp_path / "t.csv").write_text("a,b,c\n1,2.5,x\n,,\n")
        df = formats.read_external_csv(spark, str(tmp_path / "t.csv"))
        assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
        assert collect_rows(df) == [(1, 2.5, "x"), (None, None, None)]

    def test_numeric_columns_accept_null_markers_and_reject_invalid_values(
        self, spark, tmp_path
    ):
        path = tmp_path / "t.csv"
        schema = StructType.fromDDL("n long, x double, text string")
        path.write_text(
            "\N{ZERO WIDTH NO-BREAK SPACE}n,x,text\r\n3.0,NA,NA\r\nnan,1e3,\r\n",
            newline="",
        )
        assert collect_rows(formats.read_external_csv(spark, str(path), schema)) == [
            (3, None, "NA"),
            (None, 1000.0, None),
        ]
        path.write_text("n,x,text\n3.5,1,a\n")
        with pytest.raises(
            SparkRuntimeException, match="Column n holds the unreadable value 3.5"
        ):
            formats.read_external_csv(spark, str(path), schema).collect()

    def test_resolves_schema_columns_by_name(self, spark, tmp_path):
        path = tmp_path / "t.csv"
        schema = StructType.fromDDL("n long, text string")
        path.write_text("text,extra,n\na,b,1\n")
        assert collect_rows(formats.read_external_csv(spark, str(path), schema)) == [
            (1, "a")
        ]
        path.write_text("text,extra\na,b\n")
        with pytest.raises(ValueError, match="lacks or repeats n"):
            formats.read_external_csv(spark, str(path), schema)

    def test_source_seq_is_independent_of_file_layout_and_split_size(
        self, spark, tmp_path
    ):
        header = ",".join(FEED_SCHEMAS["applicants"].names)
        lines = [f"A{index % 250},{index},,,,,,,,,,2024-01-01," for index in range(400)]
        layouts = {"whole": [lines], "parts": [lines[:20], lines[20:30], lines[30:]]}
        results = []
        for (name, parts), split_bytes in product(layouts.items(), ("128m", "3000")):
            (tmp_path / name / "applicants.csv").mkdir(parents=True, exist_ok=True)
            for index, part in enumerate(parts):
                (tmp_path / name / "applicants.csv" / f"{index}.csv").write_text(
                    "\n".join([header, *part])
                )
            with spark_settings(
                spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
            ):
                jobs = (quality.latest_submission, distributions.sample_applications)
                results.append(
                    [set(job(spark, str(tmp_path / name)).collect()) for job in jobs]
                )
        assert all(result == results[0] for result in results)
        assert sorted((row.age, row.source_seq) for row in results[0][0]) == [
            (n, n + 1) for n in range(150, 400)
        ]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
        )

    def test_upsert_keeps_latest_value_per_key(self, spark, table):
        assert not table.exists() and table.read().count() == 0
        for rows in (
            [("a", 1), ("b", 1), (None, 1)],
            [("a", 2), ("c", 2), (None, 2)],
            [("a", None)],
            [],
        ):
            table.upsert(create_local_df(spark, rows, KEY_VALUE_SCHEMA))
        assert dict(collect_rows(table.read())) == {"a": None, "b": 1, "c": 2, None: 2}
        assert table.read().count() == 4

    def test_reads_have_snapshot_isolation(self, spark, table):
        table.upsert(create_local_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
        snapshot_df = table.read()
        table.upsert(snapshot_df.withColumn("value", F.col("value") + 1))
        assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
            [("a", 1)],
            [("a", 2)],
        )

    def test_interrupted_upsert_leaves_table_unchanged(self, spark, table, tmp_path):
        table.upsert(create_local_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
        with fail_before_commit("_commits"), pytest.raises(Stop):
            table.upsert(create_local_df(spark, [("a", 2), ("b", 2)], KEY_VALUE_SCHEMA))
        assert collect_rows(table.read()) == [("a", 1)]

        (tmp_path / "_commits" / "000000000001.json").write_text('{"parts": ["rows-')
        assert collect_rows(table.read()) == [("a", 1)]
        table.upsert(create_local_df(spark, [("a", 3)], KEY_VALUE_SCHEMA))
        assert collect_rows(table.read()) == [("a", 3)]

    def test_key_lookup_prunes_buckets(self, spark, table):
        table.replace(
            spark.range(400).selectExpr("string(id) AS key", "id AS value"),
            "first",
            size=2**28,
        )
        table.upsert(create_local_df(spark, [("7", -1), ("8", -1)], KEY_VALUE_SCHEMA))
        table.upsert(create_local_df(spark, [], KEY_VALUE_SCHEMA))
        bucket_values = dict(
            collect_rows(
                table.read(near=create_local_df(spark, [("7", 0)], KEY_VALUE_SCHEMA))
            )
        )
        assert bucket_values["7"] == -1 and len(bucket_values) < 400 / 5
        assert (table.read().count(), table.basis()) == (400, "first")

    @pytest.mark.parametrize(("rewrite_share", "folders_read"), [(0.0, 1), (1e9, 2)])
    def test_compaction_preserves_rows(
        self, spark, table, monkeypatch, rewrite_share, folders_read
    ):
        monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 2)
        monkeypatch.setattr(KeyedTable, "REWRITE_SHARE", rewrite_share)
        for step in range(4):
            table.upsert(
                create_local_df(
                    spark, [("shared", step), (f"own {step}", step)], KEY_VALUE_SCHEMA
                )
            )
        assert_same_rows(
            collect_rows(table.read()),
            [("shared", 3), *((f"own {step}", step) for step in range(4))],
        )
        assert (
            len({Path(path).parent for path in table.read().inputFiles()})
            == folders_read
        )


def test_append_is_atomic_across_tables(spark, tmp_path):
    tables = AppendOnlyTables(spark, str(tmp_path))

    def append_batch(value):
        tables.append(
            {
                name: create_local_df(spark, [(name, value)], KEY_VALUE_SCHEMA)
                for name in "ab"
            }
        )

    def read_values():
        return [
            sorted(
                row.value
                for row in tables.read(
                    name, StructType.fromDDL(KEY_VALUE_SCHEMA)
                ).collect()
            )
            for name in "ab"
        ]

    append_batch(1)
    with fail_before_commit("_commits"), pytest.raises(Stop):
        append_batch(2)
    assert read_values() == [[1], [1]]
    append_batch(3)
    assert read_values() == [[1, 3], [1, 3]]


class TestDeliveries:
    def test_quarantines_malformed_lines_with_line_number_and_reason(
        self, spark, tmp_path
    ):
        header = ",".join(FEED_SCHEMAS["mobile_money_transactions"].names)
        lines = [
            header,
            'A,1,2.5,NaN,"", MTN ,3',
            "",
            "B,1,12 500,1,1,MTN,3",
            "C;1;1",
            header,
            "D,1,1,1,1,MTN,3.0",
        ]
        store = DeliveryStore(spark, str(tmp_path))
        store.load(
            create_local_df(
                spark,
                [(7, "mobile_money_transactions", "m.csv", "\r\n".join(lines))],
                DELIVERIES_SCHEMA,
            )
        )
        assert collect_rows(store.rows("mobile_money_transactions")) == [
            (7, "A", 1.0, 2.5, None, None, " MTN ", 3)
        ]
        reasons = {
            4: "bad_number",
            5: "wrong_field_count",
            6: "bad_number",
            7: "bad_number",
        }
        expected = [
            (7, line_no, lines[line_no - 1], reason)
            for line_no, reason in reasons.items()
        ]
        assert_same_rows(collect_rows(store.rejected().drop("feed")), expected)

    def test_load_is_idempotent(self, spark, awkward_dir, tmp_path):
        deliveries_df = read_table(spark, awkward_dir, "csv_deliveries")
        store = DeliveryStore(spark, str(tmp_path))
        store.load(deliveries_df.filter("file_id % 2 = 0"))
        with fail_before_commit("_commits"), pytest.raises(Stop):
            store.load(deliveries_df)
        store.load(deliveries_df)
        store.load(deliveries_df)

        assert_same_table(
            store.accounts(), run_sql(ingestion_sql.LINE_RECONCILIATION, awkward_dir)
        )
        for feed in FEED_SCHEMAS:
            assert_same_table(
                store.rows(feed),
                run_sql(ingestion_sql.accepted_rows_sql(feed), awkward_dir),
            )
        assert store.rejected().count() == sum(
            row.data_lines - row.accepted for row in store.accounts().collect()
        )

    def test_header_mapped_files_update_features_regardless_of_load_order(
        self, spark, tmp_path
    ):
        def make_delivery(file_id, feed, *records, columns=None):
            columns = columns or ["note", *reversed(FEED_SCHEMAS[feed].names)]
            lines = [
                ",".join(str(record.get(column, "")) for column in columns)
                for record in records
            ]
            csv_text = "\n".join(
                ["\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(columns), *lines]
            )
            return {
                "file_id": file_id,
                "feed": feed,
                "file_name": "made-up.csv",
                "csv_text": csv_text,
            }

        def make_submission(applicant_id, age, **overrides):
            return {
                "applicant_id": applicant_id,
                "age": age,
                "date_demande": "2024-05-01",
                **overrides,
            }

        credit = {
            "applicant_id": "A",
            "credit_id": "C",
            "montant_xaf": 5.0,
            "date_credit": "2023-01-01",
        }
        account = {"applicant_id": "A", "anciennete_compte_mois": 1}
        base_tables = {
            "applicants": [
                make_submission("A", 20, source_seq=99),
                make_submission("S", 21, source_seq=100),
            ],
            "credit_history": [credit],
            "mobile_money_transactions": [account],
        }
        deliveries = [
            make_delivery(
                5,
                "applicants",
                make_submission("A", 30),
                make_submission("A", 31),
                make_submission("", 40),
                make_submission("B", 40, note="a,b"),
            ),
            make_delivery(
                6,
                "mobile_money_transactions",
                account,
                account | {"anciennete_compte_mois": 9},
            ),
            make_delivery(
                1,
                "applicants",
                make_submission("N", 50),
                make_submission("N", "old"),
                make_submission("A", 60),
                make_submission("A", 61),
            ),
            make_delivery(
                2,
                "applicants",
                make_submission("R", 40),
                columns=["age", *FEED_SCHEMAS["applicants"].names],
            ),
            make_delivery(
                3, "credit_history", credit, credit, credit | {"credit_id": ""}
            ),
            make_delivery(
                4, "credit_history", credit, columns=["applicant_id", "credit_id"]
            ),
        ]
        for run, run_deliveries in enumerate([deliveries[:2], deliveries]):
            data_dir = awkward_data.write_tables(
                tmp_path / f"data{run}",
                base_tables | {"csv_deliveries": run_deliveries},
            )
            features_df = ingestion.csv_deliveries_to_features(
                spark, data_dir, f"{tmp_path}/out"
            )
        actual_df = features_df.select(
            "applicant_id",
            "age",
            "total_montant_xaf",
            "anciennete_compte_mois",
            "file_id",
            "line_no",
        )
        expected = [
            ("A", 31, 15.0, 9, 5, 3),
            ("N", 50, None, None, 1, 2),
            ("S", 21, None, None, None, None),
        ]
        assert sorted(collect_rows(actual_df)) == expected
        rejected_df = DeliveryStore(
            spark, f"{tmp_path}/out/named_deliveries"
        ).rejected()
        assert sorted(
            collect_rows(rejected_df.select("file_id", "line_no", "reason"))
        ) == [
            (1, 3, "bad_number"),
            *product([2], [1, 2], ["bad_header"]),
            (3, 4, "empty_id"),
            *product([4], [1, 2], ["bad_header"]),
            (5, 4, "empty_id"),
            (5, 5, "wrong_field_count"),
        ]


class TestWorkspace:
    def test_materialized_keeps_result_and_deletes_intermediate_tables(self, spark):
        shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        scratch_before = set(shared_dir.glob("*scratch*"))
        with workspace.scratch_scope():
            result_df = workspace.materialized(
                lambda: workspace.materialize(spark.range(3)).filter("id > 0")
            )()
            assert (
                result_df.count() == 2
                and len(set(shared_dir.glob("*scratch*")) - scratch_before) == 1
            )
        assert set(shared_dir.glob("*scratch*")) == scratch_before

    def test_writes_intermediate_results_to_shared_dir(self, spark):
        shared_dir = spark.conf.get("spark.checkpoint.dir")
        assert workspace.resolve_output_dir(spark).startswith(shared_dir)
        assert all(
            shared_dir in path
            for path in workspace.materialize(spark.range(3)).inputFiles()
        )
        assert shared_dir in spark.sparkContext.getCheckpointDir()

    @pytest.mark.parametrize(
        "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
    )
    def test_cluster_requires_shared_checkpoint_dir(self, master):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_fingerprint_changes_when_table_is_overwritten(spark, tmp_path):
    path = str(tmp_path / "table")
    fingerprints = [files.fingerprint(spark, path)]
    for _ in range(2):
        formats.write_parquet(spark.range(3), path)
        fingerprints.append(files.fingerprint(spark, path))
    assert len(set(fingerprints)) == 3
    assert fingerprints[0] is None and fingerprints[-1] == files.fingerprint(
        spark, path
    )


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="applicants.parquet"):
        read_table(spark, str(tmp_path), "applicants")
