"""Test approximate and sampled reports, and the side output tables that reports write."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.plans import distributions, exploration, preprocessing, profiles, quality
from riskloom.plans.shared_sql import RAW_TABLE_QUERIES
from tests.helpers import as_pandas, assert_same_table, run_sql
from tests.test_jobs_against_sql import SQL_BY_JOB


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_raw_tables(data_dir):
    return {
        name: as_pandas(run_sql(f"SELECT * FROM {query}", data_dir))
        for name, query in RAW_TABLE_QUERIES.items()
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    tables = read_raw_tables(data_dir)
    estimates = profiles.approx_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 17 * 5
    for table, column, pct, value_count, estimate in estimates:
        values = tables[table][column].dropna()
        assert value_count == len(values)
        if value_count:
            assert estimate in set(values)
            assert (values < estimate).sum() <= (pct / 100 + 0.001) * value_count + 1
            assert (values <= estimate).sum() >= (pct / 100 - 0.001) * value_count - 1
        else:
            assert estimate is None


def test_approx_cardinality_is_within_five_percent(spark, data_dir):
    tables = read_raw_tables(data_dir)
    estimates = profiles.approx_cardinality(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 29
    for table, column, value_count, estimate in estimates:
        values = tables[table][column].dropna()
        assert value_count == len(values)
        assert estimate == pytest.approx(values.nunique(), rel=0.05)


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (distributions.sample_applications, "applicants", "source_seq"),
        (
            distributions.sample_mobile_accounts,
            "mobile_money_transactions",
            "applicant_id",
        ),
    ],
)
def test_samples_source_rows_uniformly(spark, data_dir, job, table, key):
    source = read_raw_tables(data_dir)[table].set_index(key).sort_index()
    sample = as_pandas(job(spark, data_dir)).set_index(key)
    assert sorted(sample.pop("draw_no")) == list(range(1, min(5000, len(source)) + 1))
    assert sample.index.is_unique
    assert sample.equals(source.loc[sample.index, sample.columns].astype(sample.dtypes))
    if len(source) > 5000:
        deciles = np.array_split(source.index.isin(sample.index), 10)
        assert [decile.sum() for decile in deciles] == pytest.approx([500] * 10, abs=60)


def test_out_of_range_rows_are_quarantined_with_violations(
    spark, awkward_dir, tmp_path
):
    counts = quality.validate_value_ranges(spark, awkward_dir, str(tmp_path)).collect()
    for table, column, _, _, below_count, above_count in counts:
        quarantined = pq.read_table(tmp_path / "out_of_range" / table).to_pandas()
        low, high = quality.VALID_RANGES[table][column]
        is_flagged = [
            column in violations for violations in quarantined.offending_columns
        ]
        assert (
            is_flagged
            == ((quarantined[column] < low) | (quarantined[column] > high)).tolist()
        )
        assert sum(is_flagged) == below_count + above_count
        assert quarantined.offending_columns.map(len).min() >= 1


def test_income_outliers_are_written(spark, sample_dir, tmp_path):
    box_stats = distributions.income_box_statistics(
        spark, sample_dir, str(tmp_path)
    ).first()
    is_outlier = f"revenu_mensuel_xaf NOT BETWEEN {box_stats.whisker_low} AND {box_stats.whisker_high}"
    expected = run_sql(
        f"SELECT source_seq, revenu_mensuel_xaf FROM {RAW_TABLE_QUERIES['applicants']} WHERE {is_outlier}",
        sample_dir,
    )
    assert len(expected) == box_stats.outliers_low + box_stats.outliers_high > 0
    assert_same_table(pq.read_table(tmp_path / "income_outliers"), expected)


def test_dummy_encoded_table_has_one_column_per_indicator(spark, awkward_dir, tmp_path):
    summary = as_pandas(
        preprocessing.dummy_encode(spark, awkward_dir, str(tmp_path))
    ).set_index("applicant_id")
    written = (
        pq.read_table(tmp_path / "dummy_encoded").to_pandas().set_index("applicant_id")
    )
    (indicator_count,) = set(summary.indicator_count)
    assert len(written.columns) == 36 - 5 + indicator_count
    assert not set(preprocessing.DUMMY_CATEGORIES) & set(written.columns)
    for applicant_id, indicators in written.iloc[:, -indicator_count:].iterrows():
        assert set(indicators) <= {0, 1}
        assert list(indicators.index[indicators == 1]) == list(
            summary.active_indicators[applicant_id]
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_exploratory_report_overwrites_all_output_tables(
    spark, bare_dir, tmp_path, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exploration.exploratory_report(spark, bare_dir, str(tmp_path))
    index = {
        row.report: row
        for row in exploration.exploratory_report(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    assert len(index) == 20
    for report in exploration.REPORTS:
        written = spark.read.parquet(f"{tmp_path}/reports/{report.__name__}").toArrow()
        assert index[report.__name__][1:] == written.shape
        assert_same_table(
            written,
            (
                run_sql(SQL_BY_JOB[report], data_dir)
                if report in SQL_BY_JOB
                else report(spark, data_dir)
            ),
        )
