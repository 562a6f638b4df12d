"""The field catalog: which XML path feeds which column, and with what type.

The catalog is configuration, one row per extracted field (about 75 rows). It is read from
its table once per job and turned, on the driver, into a Spark schema for the XML parser and
into Column expressions. Its size is fixed by the form, not by the data, so collecting it is
bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Version years below this use the old element names; this year itself uses the new names,
# except that the organization name path drops its trailing "Txt".
NEW_LAYOUT_YEAR = 2013
MID_LAYOUT_SUFFIX = "Txt"
MID_LAYOUT_KEY = "organization_name"

# Categories whose fields are shares of a total (category -> total column).
RATIO_TOTALS = {
    "revenue": "total_revenue",
    "expense": "total_expense",
    "assets": "total_assets",
    "liabilities": "total_liabilities",
}

# Number of officer pay columns kept per filing, highest first.
N_OFFICERS = 5
OFFICER_COLUMNS = tuple(f"officer_{i}" for i in range(N_OFFICERS))

# The form's fields in their canonical order, which is also the column order of the stored
# filing table. A catalog table carries no row order, so fields are sorted by this list;
# keys outside it follow, by name.
FIELD_ORDER = (
    "organization_name", "ein", "tax_year", "founded_year", "mission", "n_board", "n_employees",
    "n_volunteers", "is_new_program", "is_change_program", "is_political", "is_lobbying",
    "is_endowment", "is_independent_audit", "is_school", "is_foreign", "is_gaming", "is_hospital",
    "is_grants_organizations", "is_grants_individuals", "is_terminated", "is_liquidated",
    "contributions_revenue", "program_revenue", "investment_revenue", "other_revenue", "total_revenue",
    "federated_campaigns_revenue", "fundraising_revenue", "grants_revenue",
    "other_contribution_revenue", "grant_expense", "member_expense", "salaries_expense",
    "prof_fundraising_expense", "total_fundraising_expense", "other_expense", "total_expense",
    "program_expense", "officer_salaries_expense", "nonofficer_salaries_expense", "benefits_expense",
    "legal_expense", "accounting_expense", "travel_expense", "advertising_expense", "office_expense",
    "it_expense", "occupancy_expense", "insurance_expense", "depreciation_expense", "profit",
    "total_assets", "noninterest_cash_assets", "savings_cash_assets", "pledges_assets",
    "receivable_assets", "land_assets", "depreciated_land_assets", "investment_assets", "other_assets",
    "total_liabilities", "payment_liabilities", "mortgage_liabilities", "net_assets",
    "current_endowment", "minus1_endowment", "minus2_endowment", "minus3_endowment", "minus4_endowment",
    "percent_board_endowment", "percent_permanent_endowment", "percent_temporary_endowment",
    "officer_pay",
)
_RANK = {k: i for i, k in enumerate(FIELD_ORDER)}

SCALAR_TYPES = ("str", "int", "float", "bool")
LIST_TYPE = "int_list"


@dataclass(frozen=True)
class Field:
    key: str
    category: str
    old_xpath: str
    new_xpath: str
    data_type: str
    form_schedule: str

    def path(self, layout: str) -> str:
        """The element path for a layout: 'old', 'mid' (version year 2013) or 'new'."""
        if layout == "old":
            return self.old_xpath
        if layout == "mid" and self.key == MID_LAYOUT_KEY and self.new_xpath.endswith(MID_LAYOUT_SUFFIX):
            return self.new_xpath[: -len(MID_LAYOUT_SUFFIX)]
        return self.new_xpath


@dataclass(frozen=True)
class Catalog:
    fields: tuple[Field, ...]

    @classmethod
    def from_dataframe(cls, df: DataFrame) -> "Catalog":
        cols = ["key", "category", "old_xpath", "new_xpath", "data_type", "form_schedule"]
        rows = df.select(*cols).collect()
        fields = [Field(*(r[c] for c in cols)) for r in rows]
        fields.sort(key=lambda f: (_RANK.get(f.key, len(_RANK)), f.key))
        return cls(tuple(fields))

    @property
    def scalar_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.data_type in SCALAR_TYPES)

    @property
    def list_field(self) -> Field:
        found = [f for f in self.fields if f.data_type == LIST_TYPE]
        if len(found) != 1:
            raise ValueError(f"expected one {LIST_TYPE} field in the catalog, found {len(found)}")
        return found[0]

    def field(self, key: str) -> Field:
        for f in self.fields:
            if f.key == key:
                return f
        raise KeyError(key)

    def keys_of(self, data_type: str) -> list[str]:
        return [f.key for f in self.fields if f.data_type == data_type]

    def numeric_keys(self, include_floats: bool = False) -> list[str]:
        """Integer amounts and counts (years excluded), optionally followed by the floats."""
        keys = [f.key for f in self.fields if f.data_type == "int" and "_year" not in f.key]
        if include_floats:
            keys += self.keys_of("float")
        return keys

    def flag_keys(self) -> list[str]:
        return self.keys_of("bool")

    def role_keys(self, role: str) -> list[str]:
        if role == "numeric":
            return self.numeric_keys(False)
        if role == "numeric_float":
            return self.numeric_keys(True)
        if role == "flags":
            return self.flag_keys()
        raise ValueError(f"unknown role {role!r}; use 'numeric', 'numeric_float' or 'flags'")

    def ratio_pairs(self) -> list[tuple[str, str]]:
        """(field, total) for every field that is a share of its category's total."""
        return [(f.key, RATIO_TOTALS[f.category]) for f in self.fields if f.category in RATIO_TOTALS]

    def filing_columns(self) -> list[str]:
        """Columns of the typed filing table, in catalog order, officers last."""
        return [f.key for f in self.scalar_fields] + list(OFFICER_COLUMNS)
