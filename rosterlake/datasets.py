"""Definitions of the three source datasets: their tables, keys, column names and types."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from rosterlake.functions.conversions import (
    COMPACT_DATE,
    DOUBLE,
    INT,
    ISO_DATE,
    LOOSE_DATE,
    TEXT,
    Conversion,
)

# Columns that identify and order the versions of a row, highest precedence first.
VERSION_COLUMN_TYPES = {"loaded_at": "timestamp_ntz", "ingest_date": "date"}
VERSION_COLUMNS = tuple(VERSION_COLUMN_TYPES)


class Field(NamedTuple):
    """A source column: its bronze name, its silver name and its type conversion."""

    raw_name: str
    name: str
    conversion: Conversion = TEXT


@dataclass(frozen=True)
class Dataset:
    """A source CSV dataset and the bronze and silver tables it is loaded into."""

    name: str
    bronze_table: str
    silver_table: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def raw_names(self) -> list[str]:
        return [field.raw_name for field in self.fields]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name in self.key]

    @property
    def raw_provider_id(self) -> str:
        """The bronze column that holds the provider id."""
        return self.fields[0].raw_name

    @property
    def bronze_schema(self) -> str:
        return to_ddl(dict.fromkeys(self.raw_names, "string") | VERSION_COLUMN_TYPES)

    @property
    def silver_schema(self) -> str:
        types = {field.name: field.conversion.sql_type for field in self.fields}
        return to_ddl(types | VERSION_COLUMN_TYPES | {"updated_at": "timestamp_ntz"})

    def silver_name(self, raw_name: str) -> str:
        return self.names[self.raw_names.index(raw_name)]

    def deciding(self, columns: Iterable[str]) -> list[Field]:
        """Return the key and the leading fields needed to deduplicate and select ``columns``.

        Ties between versions are broken column by column, so versions that are equal up to the
        last requested column are interchangeable and the later columns can be pruned.
        """
        value_columns = set(columns) - {*self.key, *VERSION_COLUMNS}
        last_index = max(map(self.names.index, value_columns), default=-1)
        return [
            field
            for index, field in enumerate(self.fields)
            if index <= last_index or field.name in self.key
        ]


def to_ddl(types: dict[str, str]) -> str:
    """Build a DDL schema string from column names and SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())


# Columns of the daily staffing file, in file order: one row per facility and work day.
STAFFING = Dataset(
    name="daily_nurse_staffing",
    bronze_table="daily_staffing_raw",
    silver_table="fct_staffing_levels",
    key=("provider_id", "work_date"),
    fields=(
        Field("provnum", "provider_id"),
        Field("provname", "provider_name"),
        Field("city", "provider_city"),
        Field("state", "provider_state"),
        Field("county_name", "provider_county_name"),
        Field("county_fips", "provider_county_fips"),
        Field("cy_qtr", "calendar_year_quarter"),
        Field("workdate", "work_date", COMPACT_DATE),
        Field("mdscensus", "num_patients", INT),
        Field("hrs_rndon", "hrs_registered_nurses_onduty", DOUBLE),
        Field("hrs_rndon_emp", "hrs_registered_nurses_onduty_employed", DOUBLE),
        Field("hrs_rndon_ctr", "hrs_registered_nurses_onduty_contracted", DOUBLE),
        Field("hrs_rnadmin", "hrs_registered_nurse_admins", DOUBLE),
        Field("hrs_rnadmin_emp", "hrs_registered_nurse_admins_employee", DOUBLE),
        Field("hrs_rnadmin_ctr", "hrs_registered_nurse_admins_contracted", DOUBLE),
        Field("hrs_rn", "hrs_registered_nurses", DOUBLE),
        Field("hrs_rn_emp", "hrs_registered_nurses_employee", DOUBLE),
        Field("hrs_rn_ctr", "hrs_registered_nurses_contracted", DOUBLE),
        Field("hrs_lpnadmin", "hrs_licensed_practical_nurse_admins", DOUBLE),
        Field(
            "hrs_lpnadmin_emp", "hrs_licensed_practical_nurse_admins_employee", DOUBLE
        ),
        Field(
            "hrs_lpnadmin_ctr", "hrs_licensed_practical_nurse_admins_contracted", DOUBLE
        ),
        Field("hrs_lpn", "hrs_licensed_practical_nurses", DOUBLE),
        Field("hrs_lpn_emp", "hrs_licensed_practical_nurses_employee", DOUBLE),
        Field("hrs_lpn_ctr", "hrs_licensed_practical_nurses_contracted", DOUBLE),
        Field("hrs_cna", "hrs_certified_nursing_assistants", DOUBLE),
        Field("hrs_cna_emp", "hrs_certified_nursing_assistants_employee", DOUBLE),
        Field("hrs_cna_ctr", "hrs_certified_nursing_assistants_contracted", DOUBLE),
        Field("hrs_natrn", "hrs_nursing_assistant_trainees", DOUBLE),
        Field("hrs_natrn_emp", "hrs_nursing_assistant_trainees_employee", DOUBLE),
        Field("hrs_natrn_ctr", "hrs_nursing_assistant_trainees_contracted", DOUBLE),
        Field("hrs_medaide", "hrs_medication_aides", DOUBLE),
        Field("hrs_medaide_emp", "hrs_medication_aides_employee", DOUBLE),
        Field("hrs_medaide_ctr", "hrs_medication_aides_contracted", DOUBLE),
    ),
)

# Columns of the provider information file, in file order: one row per facility.
PROVIDERS = Dataset(
    name="provider_info",
    bronze_table="providers_raw",
    silver_table="dim_providers",
    key=("provider_id",),
    fields=(
        Field("cms_certification_number_ccn", "provider_id"),
        Field("provider_name", "provider_name"),
        Field("provider_address", "provider_address"),
        Field("city_town", "provider_city"),
        Field("state", "provider_state"),
        Field("zip_code", "provider_zip_code"),
        Field("telephone_number", "provider_phone_number"),
        Field("provider_ssa_county_code", "provider_ssa_county_code"),
        Field("county_parish", "provider_county_name"),
        Field("ownership_type", "ownership_type"),
        Field("number_of_certified_beds", "num_certified_beds", INT),
        Field("average_number_of_residents_per_day", "avg_residents_per_day", DOUBLE),
        Field(
            "average_residents_per_day_footnote", "avg_residents_per_day_footnote", INT
        ),
        Field("provider_type", "provider_type"),
        Field("provider_resides_in_hospital", "provider_in_hospital_flag"),
        Field("legal_business_name", "legal_business_name"),
        Field("date_first_approved", "first_approved_date", LOOSE_DATE),
        Field("affiliated_entity_name", "affiliated_entity_name"),
        Field("affiliated_entity_id", "affiliated_entity_id"),
        Field("continuing_care_retirement_community", "ccrc_flag"),
        Field("special_focus_status", "special_focus_status"),
        Field("abuse_icon", "abuse_icon_flag"),
        Field("inspection_more_than_2_years_ago", "health_inspection_gt2yrs_flag"),
        Field("provider_changed_ownership_12_months", "ownership_change_12mo_flag"),
        Field("with_a_resident_and_family_council", "resident_family_council"),
        Field(
            "sprinkler_systems_in_all_required_areas", "sprinkler_all_required_areas"
        ),
        Field("overall_rating", "overall_rating", INT),
        Field("overall_rating_footnote", "overall_rating_footnote", INT),
        Field("health_inspection_rating", "health_inspection_rating", INT),
        Field(
            "health_inspection_rating_footnote",
            "health_inspection_rating_footnote",
            INT,
        ),
        Field("qm_rating", "qm_rating", INT),
        Field("qm_rating_footnote", "qm_rating_footnote", INT),
        Field("long_stay_qm_rating", "long_stay_qm_rating", INT),
        Field("long_stay_qm_rating_footnote", "long_stay_qm_rating_footnote", INT),
        Field("short_stay_qm_rating", "short_stay_qm_rating", INT),
        Field("short_stay_qm_rating_footnote", "short_stay_qm_rating_footnote", INT),
        Field("staffing_rating", "staffing_rating", INT),
        Field("staffing_rating_footnote", "staffing_rating_footnote", INT),
        Field("reported_staffing_footnote", "reported_staffing_footnote", INT),
        Field("physical_therapist_staffing_footnote", "pt_staffing_footnote", INT),
        Field("reported_nurse_aide_hrs_resday", "reported_aide_hrs_resday", DOUBLE),
        Field("reported_lpn_hrs_resday", "reported_lpn_hrs_resday", DOUBLE),
        Field("reported_rn_hrs_resday", "reported_rn_hrs_resday", DOUBLE),
        Field("reported_licensed_hrs_resday", "reported_licensed_hrs_resday", DOUBLE),
        Field(
            "reported_total_nurse_hrs_resday", "reported_total_nurse_hrs_resday", DOUBLE
        ),
        Field(
            "total_nurse_staff_hrs_resday_weekend",
            "reported_weekend_total_nurse_hrs_resday",
            DOUBLE,
        ),
        Field(
            "registered_nurse_hrs_resday_weekend",
            "reported_weekend_rn_hrs_resday",
            DOUBLE,
        ),
        Field(
            "reported_physical_therapist_hrs_resday", "reported_pt_hrs_resday", DOUBLE
        ),
        Field("total_nursing_staff_turnover", "total_nurse_turnover", DOUBLE),
        Field(
            "total_nursing_staff_turnover_footnote",
            "total_nurse_turnover_footnote",
            INT,
        ),
        Field("registered_nurse_turnover", "rn_turnover", DOUBLE),
        Field("registered_nurse_turnover_footnote", "rn_turnover_footnote", INT),
        Field("administrators_who_have_left", "administrator_turnover_count", INT),
        Field(
            "administrator_turnover_footnote", "administrator_turnover_footnote", INT
        ),
        Field("nursing_case_mix_index", "nursing_case_mix_index", DOUBLE),
        Field("nursing_case_mix_index_ratio", "nursing_case_mix_index_ratio", DOUBLE),
        Field("case_mix_nurse_aide_hrs_resday", "case_mix_aide_hrs_resday", DOUBLE),
        Field("case_mix_lpn_hrs_resday", "case_mix_lpn_hrs_resday", DOUBLE),
        Field("case_mix_rn_hrs_resday", "case_mix_rn_hrs_resday", DOUBLE),
        Field(
            "case_mix_total_nurse_hrs_resday", "case_mix_total_nurse_hrs_resday", DOUBLE
        ),
        Field(
            "case_mix_weekend_total_nurse_hrs_resday",
            "case_mix_weekend_total_nurse_hrs_resday",
            DOUBLE,
        ),
        Field("adjusted_nurse_aide_hrs_resday", "adjusted_aide_hrs_resday", DOUBLE),
        Field("adjusted_lpn_hrs_resday", "adjusted_lpn_hrs_resday", DOUBLE),
        Field("adjusted_rn_hrs_resday", "adjusted_rn_hrs_resday", DOUBLE),
        Field(
            "adjusted_total_nurse_hrs_resday", "adjusted_total_nurse_hrs_resday", DOUBLE
        ),
        Field(
            "adjusted_weekend_total_nurse_hrs_resday",
            "adjusted_weekend_total_nurse_hrs_resday",
            DOUBLE,
        ),
        Field(
            "rating_cycle_1_standard_survey_date", "rating_cycle1_standard_survey_date"
        ),
        Field(
            "rating_cycle_1_total_deficiencies",
            "rating_cycle1_total_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_1_standard_deficiencies",
            "rating_cycle1_standard_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_1_complaint_deficiencies",
            "rating_cycle1_complaint_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_1_health_deficiency_score",
            "rating_cycle1_health_deficiency_score",
            INT,
        ),
        Field(
            "rating_cycle_1_number_of_health_revisits",
            "rating_cycle1_health_revisits",
            INT,
        ),
        Field(
            "rating_cycle_1_health_revisit_score",
            "rating_cycle1_health_revisit_score",
            INT,
        ),
        Field(
            "rating_cycle_1_total_health_score", "rating_cycle1_total_health_score", INT
        ),
        Field(
            "rating_cycle_2_standard_survey_date", "rating_cycle2_standard_survey_date"
        ),
        Field(
            "rating_cycle_2_total_deficiencies",
            "rating_cycle2_total_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_2_standard_deficiencies",
            "rating_cycle2_standard_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_2_complaint_deficiencies",
            "rating_cycle2_complaint_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_2_health_deficiency_score",
            "rating_cycle2_health_deficiency_score",
            INT,
        ),
        Field(
            "rating_cycle_2_number_of_health_revisits",
            "rating_cycle2_health_revisits",
            INT,
        ),
        Field(
            "rating_cycle_2_health_revisit_score",
            "rating_cycle2_health_revisit_score",
            INT,
        ),
        Field(
            "rating_cycle_2_total_health_score", "rating_cycle2_total_health_score", INT
        ),
        Field(
            "rating_cycle_3_standard_survey_date", "rating_cycle3_standard_survey_date"
        ),
        Field(
            "rating_cycle_3_total_deficiencies",
            "rating_cycle3_total_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_3_standard_deficiencies",
            "rating_cycle3_standard_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_3_complaint_deficiencies",
            "rating_cycle3_complaint_health_deficiencies",
            INT,
        ),
        Field(
            "rating_cycle_3_health_deficiency_score",
            "rating_cycle3_health_deficiency_score",
            INT,
        ),
        Field(
            "rating_cycle_3_number_of_health_revisits",
            "rating_cycle3_health_revisits",
            INT,
        ),
        Field(
            "rating_cycle_3_health_revisit_score",
            "rating_cycle3_health_revisit_score",
            INT,
        ),
        Field(
            "rating_cycle_3_total_health_score", "rating_cycle3_total_health_score", INT
        ),
        Field(
            "total_weighted_health_survey_score",
            "total_weighted_health_survey_score",
            DOUBLE,
        ),
        Field(
            "number_of_facility_reported_incidents", "facility_reported_incidents", INT
        ),
        Field("number_of_substantiated_complaints", "substantiated_complaints", INT),
        Field("citations_from_infection_control", "infection_control_citations", INT),
        Field("number_of_fines", "fines_count", INT),
        Field("total_amount_of_fines_in_dollars", "fines_total_dollars", DOUBLE),
        Field("number_of_payment_denials", "payment_denials_count", INT),
        Field("total_number_of_penalties", "total_penalties_count", INT),
        Field("location", "provider_full_address"),
        Field("latitude", "provider_latitude", DOUBLE),
        Field("longitude", "provider_longitude", DOUBLE),
        Field("geocoding_footnote", "geocoding_footnote", INT),
        Field("processing_date", "processing_date", ISO_DATE),
    ),
)

# Columns of the claims quality measures, in file order: one row per facility and measure.
CLAIMS = Dataset(
    name="claims_quality_measures",
    bronze_table="claims_raw",
    silver_table="dim_claims",
    key=("provider_id", "measure_code"),
    fields=(
        Field("cms_certification_number_ccn", "provider_id"),
        Field("provider_name", "provider_name"),
        Field("provider_address", "provider_address"),
        Field("city_town", "provider_city"),
        Field("state", "provider_state"),
        Field("zip_code", "provider_zip_code"),
        Field("measure_code", "measure_code", INT),
        Field("measure_description", "measure_description"),
        Field("resident_type", "resident_type"),
        Field("adjusted_score", "adjusted_score", DOUBLE),
        Field("observed_score", "observed_score", DOUBLE),
        Field("expected_score", "expected_score", DOUBLE),
        Field("footnote_for_score", "measure_score_footnote", INT),
        Field("used_in_quality_measure_five_star_rating", "used_in_five_star_rating"),
        Field("measure_period", "measure_period"),
        Field("location", "provider_full_address"),
        Field("processing_date", "processing_date", ISO_DATE),
    ),
)

DATASETS = (STAFFING, PROVIDERS, CLAIMS)
DIMENSIONS = (PROVIDERS, CLAIMS)

# Maps each nursing role in the staffing file to the silver columns for its total, employee and
# contractor hours.
ROLE_HOURS_COLUMNS = {
    role: tuple(
        STAFFING.silver_name(f"hrs_{role}{suffix}") for suffix in ("", "_emp", "_ctr")
    )
    for role in ("rndon", "rnadmin", "rn", "lpnadmin", "lpn", "cna", "natrn", "medaide")
}
# Total hours columns for registered nurses: direct care, director of nursing and administration.
RN_HOURS_COLUMNS = tuple(
    ROLE_HOURS_COLUMNS[role][0] for role in ("rn", "rndon", "rnadmin")
)
