"""Test reports on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from rosterlake.cli import reports
from rosterlake.datasets import STAFFING
from rosterlake.inputs import SCHEMAS
from tests.builders import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    make_arrow_table,
    claim,
    make_drive_file,
    make_change_event,
    provider,
    make_staffing_row,
)
from tests.comparison import assert_rows_equal

WEEK_4 = date(2024, 7, 22)
CUTOFF = date(2024, 6, 3)
RELOAD_OVERRIDES = {"loaded_at": datetime(2025, 1, 1)}
ZERO_OTHER_HOURS = {
    name: "0"
    for name in set(STAFFING.raw_names) - {"hrs_rn"}
    if name.startswith("hrs_")
}


def april_date(day: int) -> date:
    """Return the given day in April 2024. April 1 is a Monday."""
    return date(2024, 4, day)


def worked(name, day: int, rn_hours, *args, **kwargs) -> dict:
    return make_staffing_row(name, f"202404{day:02}", rn_hours, *args, **kwargs)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables. Each provider has a readmission claim by default."""

    def run_report(name, staffing=(), providers=(), claims=None, **tables):
        provider_ids = (next(iter(row.values())) for row in providers)
        claims = (
            [claim(provider_id, drop=CUTOFF) for provider_id in provider_ids]
            if claims is None
            else claims
        )
        tables |= {
            "daily_staffing_raw": staffing,
            "providers_raw": providers,
            "claims_raw": claims,
        }
        for table_name, schema in SCHEMAS.items():
            arrow_table = make_arrow_table(tables.get(table_name, ()), schema)
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return reports()[name](spark, str(tmp_path))

    return run_report


def test_restatement_is_compared_with_previous_delivery(report):
    staffing = [
        worked("a", 1, "8", WEEK_1, **RELOAD_OVERRIDES),
        worked("a", 1, "8.0", WEEK_2),
        worked("a", 1, "N/A", WEEK_3),
        worked("a", 1, "7", WEEK_4),
        worked("a", 1, "8", WEEK_4),
        *(
            worked(None, 1, hours, ingest_date)
            for hours, ingest_date in [("1", WEEK_1), ("2", WEEK_2)]
        ),
    ]
    assert_rows_equal(
        report("staffing_restatements", staffing),
        [
            ("a", april_date(1), WEEK_3, WEEK_2, 10, 10, None, 8.0),
            ("a", april_date(1), WEEK_4, WEEK_3, 10, 10, 8.0, None),
        ],
    )


def test_arrival_lag_uses_first_delivery_and_weeks_ending_sunday(report):
    staffing = [
        make_staffing_row("a", "20240708", "1", WEEK_1),
        make_staffing_row("a", "20240708", "2", WEEK_2),
        *(
            make_staffing_row(provider_id, "20240714", "1", WEEK_3)
            for provider_id in ("a", "b", "c", "c", None)
        ),
        make_staffing_row("a", "20240715", "1", WEEK_3),
    ]
    assert_rows_equal(
        report("staffing_arrival_lag", staffing),
        [
            (WEEK_2, WEEK_1, -7, 1, 1, 0.25),
            (WEEK_2, WEEK_3, 7, 3, 4, 1.0),
            (WEEK_3, WEEK_3, 0, 1, 1, 1.0),
        ],
    )


def test_reverted_attribute_starts_new_validity_period(report):
    snapshots = [("20", CUTOFF), ("20.0", WEEK_2), (None, WEEK_3), ("20", WEEK_4)]
    providers = [*(provider("a", *snapshot) for snapshot in snapshots), provider(None)]
    assert_rows_equal(
        report("provider_attribute_history", providers=providers),
        [
            ("a", 1, CUTOFF, WEEK_3, None, None, 20, None, 2),
            ("a", 2, WEEK_3, WEEK_4, None, None, None, None, 1),
            ("a", 3, WEEK_4, None, None, None, 20, None, 1),
        ],
    )


def test_revision_impact_counts_late_rows_corrections_and_bed_count_changes(report):
    initial_rows = [worked(provider_id, 1, "10", CUTOFF) for provider_id in "abc"]
    late_rows = [worked("a", 1, "40"), worked("a", 2, "5")]
    providers = [
        *(provider(provider_id, "20", CUTOFF) for provider_id in "abc"),
        provider("b", "5"),
    ]
    assert_rows_equal(
        report("gold_revision_impact", initial_rows + late_rows, providers),
        [
            (april_date(1), 0, 0, 2, 1, 1.0, 2.0, 0.5, 1.0),
            (april_date(2), 1, 0, 0, 0, None, 0.5, None, 0.5),
        ],
    )


def test_no_rn_streak_ends_at_gap_null_or_any_rn_hours(report):
    staffing = [
        worked("a", day, "0", **ZERO_OTHER_HOURS)
        for day in (1, 2, 4, 5, 6, 7, 8, 9, 10)
    ]
    staffing += [
        worked("a", 5, None, WEEK_2, **ZERO_OTHER_HOURS),
        worked("a", 7, "0", WEEK_2, **ZERO_OTHER_HOURS | {"hrs_rndon": "8"}),
        worked("a", 10, "0", WEEK_2, residents="0", **ZERO_OTHER_HOURS),
    ]
    streaks = [(1, 2, 2, 20), (4, 4, 1, 10), (6, 6, 1, 10), (8, 9, 2, 20)]
    expected = [
        ("a", april_date(start), april_date(end), *counts)
        for start, end, *counts in streaks
    ]
    assert_rows_equal(report("no_rn_streaks", staffing), expected)


def test_outliers_exclude_boundary_values_and_group_weekends_separately(report):
    hours = {
        1: "5",
        2: "40",
        3: "40",
        4: "50",
        5: "60",
        8: "60",
        9: "90",
        10: "60",
        11: "40",
    }
    staffing = [
        worked("a", day, value) for day, value in (hours | {6: "1", 7: "1"}).items()
    ]
    actual_df = report("staffing_outlier_days", staffing, [provider("a")])
    assert_rows_equal(actual_df, [("a", april_date(1), True, 0.5, 4.0, 6.0, "low")])


def test_weekend_staffing_drop_uses_ratio_of_sums(report):
    staffing = [
        worked("a", 1, "10"),
        worked("a", 2, "70", residents="30"),
        worked("a", 3, "9", residents="0"),
        worked("a", 6, "5"),
        worked("a", 7, None),
        worked("b", 6, "5"),
    ]
    assert_rows_equal(
        report(
            "weekend_staffing_drop",
            staffing,
            [provider("a", state="XA"), provider("b")],
        ),
        [("a", "XA", 2, 1, 2.0, 0.5, 0.25), ("b", None, 0, 1, None, 0.5, None)],
    )


def test_reporting_gaps_are_clipped_to_period_bounds(report):
    work_dates = ("20240331", "20240403", "20240404", "20240629", "20240701")
    staffing = [
        *(make_staffing_row("a", day, None) for day in work_dates),
        worked("unregistered", 9, "1"),
    ]
    period_end = date(2024, 6, 30)
    assert_rows_equal(
        report(
            "reporting_gaps",
            staffing,
            [provider("a"), provider("silent"), provider(None)],
        ),
        [
            ("a", april_date(1), april_date(2), 2),
            ("a", april_date(5), date(2024, 6, 28), 85),
            ("a", period_end, period_end, 1),
            ("silent", april_date(1), period_end, 91),
        ],
    )


def test_linkage_falls_back_to_name_for_ambiguous_id(report):
    providers = [
        provider(provider_id, provider_name=name, city_town="Aby", state="XA")
        for provider_id, name in [
            ("01", "Oak"),
            ("001", "Elm"),
            ("02E", "Ash"),
            ("03", "Ash"),
        ]
    ]
    reported = [
        (" 2e", "Oak"),
        (" 2e", "Oak"),
        ("1", "elm "),
        (None, "Ash"),
        ("01", "Fir"),
    ]
    staffing = [
        worked(provider_id, 1, "1", provname=name, city="ABY", state="XA")
        for provider_id, name in reported
    ]
    assert_rows_equal(
        report("unmatched_provider_linkage", staffing, providers).drop("city", "state"),
        [
            (" 2e", "Oak", 2, "id", "02E"),
            ("1", "elm ", 1, "name", "001"),
            (None, "Ash", 1, "none", None),
        ],
    )


def test_coverage_audit_assigns_first_matching_reason(report):
    staffing = [
        *(worked("a", day, "2", state="XA") for day in (1, 2)),
        *(
            make_staffing_row(provider_id, "20240701", "3")
            for provider_id in ("a", "no claim", "stranger")
        ),
        worked(None, 1, None),
        make_staffing_row("a", "someday", None),
    ]
    claims = [claim("a", "521.0"), claim("no claim", "522")]
    assert_rows_equal(
        report(
            "gold_coverage_audit",
            staffing,
            [provider("a"), provider("no claim")],
            claims,
        ),
        [
            ("kept", "XA", 2, 1, 4.0),
            ("outside_calendar", None, 1, 1, 3.0),
            ("no_claim", None, 1, 1, 3.0),
            ("no_provider", None, 1, 1, 3.0),
            ("null_key", None, 2, 1, None),
        ],
    )


def test_hours_split_validation_tolerates_rounding_differences(report):
    hours = {
        "hrs_rn_emp": "7.99",
        "hrs_lpn": "0.02",
        "hrs_cna_ctr": "-1",
        "hrs_natrn": "?",
    }
    staffing = [
        worked("a", 1, "-5"),
        worked("a", 1, "8", WEEK_2, **ZERO_OTHER_HOURS | hours),
    ]
    assert_rows_equal(
        report("hours_split_validation", staffing).drop("provider_id", "work_date"),
        [
            ("lpn", "mismatch", 0.02, 0.0, 0.0),
            ("cna", "negative", 0.0, 0.0, -1.0),
            ("natrn", "missing", None, 0.0, 0.0),
        ],
    )


def test_chain_scorecard_counts_each_provider_once(report):
    chain_fields = {
        "affiliated_entity_id": "7",
        "state": "XA",
        "total_amount_of_fines_in_dollars": "50",
    }
    providers = [
        provider(
            "a",
            "20",
            overall_rating="5",
            registered_nurse_turnover="30",
            **chain_fields,
        ),
        provider("b", "40", overall_rating="2", **chain_fields),
        provider("c", None, affiliated_entity_id="8"),
        provider("independent"),
    ]
    staffing = [worked("a", 1, "10"), worked("a", 2, "20"), worked("b", 1, None)]
    assert_rows_equal(
        report("chain_scorecard", staffing, providers),
        [("7", 2, 1, 60, 100.0, 3.5, 30.0, 30.0, 30, 1.0), ("8", 1, 0, *[None] * 7)],
    )


def test_uneven_quintiles_assign_extra_provider_to_lowest_bucket(report):
    hours = {
        "a": "10",
        "c": "20",
        "b": "20",
        "d": "40",
        "e": "50",
        "f": "60",
        "unknown": None,
    }
    claims = [claim(provider_id) for provider_id in hours if provider_id != "a"]
    claims += [
        claim("a", score="30") | {"expected_score": "20"},
        claim("f", "522", None),
    ]
    staffing = [worked(provider_id, 1, value) for provider_id, value in hours.items()]
    assert_rows_equal(
        report(
            "claims_by_staffing_quintile", staffing, list(map(provider, hours)), claims
        ),
        [
            (1, 521, 2, 1.5, 25.0, None, 1.5),
            (2, 521, 1, 2.0, 20.0, None, None),
            (3, 521, 1, 4.0, 20.0, None, None),
            (4, 521, 1, 5.0, 20.0, None, None),
            (5, 521, 1, 6.0, 20.0, None, None),
            (5, 522, 1, 6.0, None, None, None),
        ],
    )


def test_correlation_requires_three_pairs_and_nonzero_variance(report):
    samples = [("a", "10", "1", "XA"), ("b", "20", "3", "XA"), ("c", "30", "2", None)]
    staffing = [worked(provider_id, 1, hours) for provider_id, hours, *_ in samples]
    providers = [
        provider(provider_id, qm_rating=rating, state=state)
        for provider_id, _, rating, state in samples
    ]
    assert_rows_equal(
        report("staffing_outcome_correlation", staffing, providers),
        [
            ("qm_rating", "all", None, 3, 0.5, 0.5, 1.0),
            ("qm_rating", "state", "XA", 2, None, None, None),
            ("readmission_rate", "all", None, 3, None, None, None),
            ("readmission_rate", "state", "XA", 2, None, None, None),
        ],
    )


def test_duplicate_audit_assigns_one_reason_per_dropped_version(report):
    versions = [
        ("9", WEEK_1),
        ("9", WEEK_1),
        ("8", WEEK_2),
        ("8.0", WEEK_2),
        ("7", WEEK_2),
    ]
    staffing = [
        *(worked("a", 1, *version) for version in versions),
        make_staffing_row(None, None, None),
    ]
    assert_rows_equal(
        report("duplicate_version_audit", staffing).drop("table_name"),
        [(WEEK_1, 3, 1, 1, 0, 1), (WEEK_2, 3, 1, 1, 1, 0)],
    )


def test_conversion_audit_reports_most_frequent_invalid_value(report):
    staffing = [
        worked("a", 1, raw_value)
        for raw_value in [None, " 7.5 ", "1e1", ""] + ["N/A", "12,5"] * 2
    ]
    actual_df = report("type_conversion_audit", staffing)
    assert_rows_equal(
        actual_df.filter("column_name IN ('hrs_rn', 'workdate', 'measure_code')").drop(
            "table_name"
        ),
        [
            ("hrs_rn", "double", 1, 5, 2, "12,5"),
            ("workdate", "date", 0, 0, 8, None),
            ("measure_code", "int", 0, 0, 0, None),
        ],
    )


def test_staffing_surplus_does_not_offset_shortfall(report):
    staffing = [
        worked("a", 1, "5.5", **ZERO_OTHER_HOURS | {"hrs_cna": "20"}),
        worked("a", 2, "2.5", **ZERO_OTHER_HOURS | {"hrs_cna": "40"}),
        worked("a", 3, "7", **ZERO_OTHER_HOURS | {"hrs_cna": None}),
        worked("a", 4, "0", residents="0", **ZERO_OTHER_HOURS),
    ]
    assert_rows_equal(
        report("minimum_staffing_shortfalls", staffing, [provider("a")]),
        [
            ("a", "rn", 3, 1, 3.0, 0.5),
            ("a", "aide", 2, 1, 4.5, 3.0),
            ("a", "total", 2, 1, 9.3, 3.4),
        ],
    )


def test_next_run_reprocesses_changes_when_state_is_not_persisted(report):
    first = make_drive_file("1", "a.csv")
    second = make_drive_file("2", "b.csv", day=9)
    changes = [
        make_change_event(first, datetime(2024, 7, 1)),
        make_change_event(second, datetime(2024, 7, 9)),
    ]
    flags = {2: {}, 3: {"persist_state": True}, 4: {"full_refresh": True}, 10: {}}
    runs = [
        {"run_id": day, "run_time": datetime(2024, 7, day), **flags[day]}
        for day in flags
    ]
    tables = {
        "drive_files": [first, second],
        "drive_changes": changes,
        "ingest_runs": runs[::-1],
    }
    actual_df = report("ingest_scheduled_runs", **tables)
    assert_rows_equal(
        actual_df.select("run_id", "file_id"), [(2, "1"), (3, "1"), (4, "1"), (10, "2")]
    )


def test_backlog_includes_correction_with_unchanged_row_count(report):
    path_prefix = "raw/daily_nurse_staffing.csv/ingest_date="
    records_by_date = {
        WEEK_1: "2,b\n1,a",
        WEEK_2: "1,a\n3,b",
        WEEK_3: "1,a",
        WEEK_4: "",
    }
    files = [
        {
            "path": f"{path_prefix}{ingest_date}/a.csv",
            "content": f"Hrs_RN,PROVNUM\n{records}",
        }
        for ingest_date, records in records_by_date.items()
    ]
    loaded_rows = [("a", None, "1"), ("b", None, "2")]
    staffing = [
        make_staffing_row(*row, ingest_date, None)
        for row in loaded_rows
        for ingest_date in (WEEK_1, WEEK_2)
    ]
    assert_rows_equal(
        report("landing_load_backlog", staffing, landing_files=files).drop(
            "table_name"
        ),
        [
            (WEEK_1, 1, 2, 2, "loaded"),
            (WEEK_2, 1, 2, 2, "differs"),
            (WEEK_3, 1, 1, 0, "not_loaded"),
        ],
    )


def test_reports_files_superseded_in_path_collisions(report):
    files = [
        make_drive_file("copy", "a.csv", md5_checksum="x"),
        make_drive_file("lost", "old/a.txt", md5_checksum="y"),
        make_drive_file("newest", "a.csv", day=2, md5_checksum="x"),
        make_drive_file("elsewhere", "a.csv", day=3, parents=["other"]),
        make_drive_file("alone", "b.csv"),
    ]
    actual_df = report("ingest_path_clashes", drive_files=files)
    assert_rows_equal(
        actual_df.select("file_id", "landed_file_id", "same_content"),
        [("copy", "newest", True), ("lost", "newest", False)],
    )
