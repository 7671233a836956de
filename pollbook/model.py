"""The campaign data model: 20 typed tables, their keys, references and value rules.

Every rule that a relational database would enforce on insert is declared here once and
used in two places: to create the Parquet tables and to validate a batch before it is
appended (see ``operators.constraints``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed labels of the five enumerated columns, case-sensitive, in declared order.
DONOR_TYPES = ("individual", "legal entity")
INCOME_TYPES = ("cash", "sending money")
GENDERS = ("male", "female")
VOTE_TYPES = ("online", "graphic")
EVENT_TYPES = ("online", "offline")

# Default surname of a donor row whose surname column is omitted.
COMPANY_SURNAME = "This is a company"

# A voting date must be strictly after this day.
EARLIEST_VOTING_DATE = "2000-01-01"

AUDIT_COLUMN = "record_ts"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    not_null: bool = False
    max_length: int | None = None
    labels: tuple[str, ...] | None = None
    default: object = None  # value of the column when a batch omits it


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    sql: str  # a predicate that must be true (or NULL) for every row


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    serial: str | None = None
    audit_not_null: bool = False
    # Columns the stored table is bucketed on: the keys that guards and key checks join on,
    # so those joins shuffle only the new batch, never the stored rows.
    buckets_on: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def schema(self, with_audit: bool = True) -> StructType:
        fields = [StructField(c.name, c.dtype, True) for c in self.columns]
        if with_audit:
            fields.append(StructField(AUDIT_COLUMN, DateType(), True))
        return StructType(fields)

    def ddl(self, with_audit: bool = True) -> str:
        parts = []
        for f in self.schema(with_audit).fields:
            parts.append(f"`{f.name}` {f.dataType.simpleString()}")
        return ", ".join(parts)


def _id(name: str) -> Column:
    return Column(name, LongType(), not_null=True)


def _ref(name: str) -> Column:
    return Column(name, LongType())


def _text(name: str, n: int | None = None, not_null: bool = True) -> Column:
    return Column(name, StringType(), not_null=not_null, max_length=n)


def _label(name: str, labels: tuple[str, ...], not_null: bool = True) -> Column:
    return Column(name, StringType(), not_null=not_null, labels=labels)


TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    TABLES[spec.name] = spec


_add(TableSpec(
    "campaign_donors",
    (_id("campaign_donors_id"), Column("bank_book_number", LongType(), not_null=True),
     _text("name", 20), Column("surname", StringType(), max_length=20, default=COMPANY_SURNAME),
     _label("type_of_donor", DONOR_TYPES)),
    primary_key=("campaign_donors_id",), serial="campaign_donors_id", audit_not_null=True,
    buckets_on=("campaign_donors_id",)))
_add(TableSpec(
    "finances_income",
    (_id("finances_income_id"), _label("type_of_income", INCOME_TYPES)),
    primary_key=("finances_income_id",), serial="finances_income_id", audit_not_null=True,
    buckets_on=("finances_income_id",)))
_add(TableSpec(
    "finances_campaign_donors",
    (Column("financial_income_id", LongType(), not_null=True), _ref("campaign_donor_id"),
     Column("amount_of_income", FloatType(), not_null=True)),
    primary_key=("financial_income_id",),
    foreign_keys={"financial_income_id": ("finances_income", "finances_income_id"),
                  "campaign_donor_id": ("campaign_donors", "campaign_donors_id")},
    checks=(Check("positive_income", "amount_of_income", "amount_of_income > 0"),),
    audit_not_null=True, buckets_on=("financial_income_id",)))
_add(TableSpec(
    "candidates",
    (_id("candidates_id"), _text("name", 20), _text("surname", 20), _label("gender", GENDERS),
     Column("date_of_birth", DateType(), not_null=True)),
    primary_key=("candidates_id",), serial="candidates_id"))
_add(TableSpec(
    "political_party",
    (_id("political_party_id"), _text("name", 45)),
    primary_key=("political_party_id",), unique=("name",), serial="political_party_id"))
_add(TableSpec(
    "political_campaign",
    (_id("political_campaign_id"), _ref("political_party_id"), _ref("candidates_id")),
    primary_key=("political_campaign_id",),
    foreign_keys={"political_party_id": ("political_party", "political_party_id"),
                  "candidates_id": ("candidates", "candidates_id")},
    serial="political_campaign_id"))
_add(TableSpec(
    "street", (_id("street_id"), _text("street_name", 20)),
    primary_key=("street_id",), unique=("street_name",), serial="street_id"))
_add(TableSpec(
    "city", (_id("city_id"), _text("city_name", 20)),
    primary_key=("city_id",), unique=("city_name",), serial="city_id"))
_add(TableSpec(
    "district",
    (_id("district_id"), _text("district_name", 20), _text("postcode_number", 20), _ref("city_id")),
    primary_key=("district_id",), unique=("district_name", "postcode_number"),
    foreign_keys={"city_id": ("city", "city_id")}, serial="district_id"))
_add(TableSpec(
    "district_street",
    (_id("district_street_id"), _ref("district_id"), _ref("street_id")),
    primary_key=("district_street_id",),
    foreign_keys={"district_id": ("district", "district_id"), "street_id": ("street", "street_id")},
    serial="district_street_id"))
_add(TableSpec(
    "registration_info",
    (_id("registration_id"), _ref("district_street_id"), _text("building_number", 10),
     _text("apartment_number", 10)),
    primary_key=("registration_id",),
    foreign_keys={"district_street_id": ("district_street", "district_street_id")},
    serial="registration_id"))
_add(TableSpec(
    "people_info",
    (Column("passport_number", LongType(), not_null=True), _text("name", 20), _text("surname", 20),
     Column("date_of_birth", DateType(), not_null=True), _label("gender", GENDERS),
     _ref("registration_id")),
    primary_key=("passport_number",),
    foreign_keys={"registration_id": ("registration_info", "registration_id")},
    buckets_on=("passport_number",)))
_add(TableSpec(
    "elections",
    (_id("elections_id"), _ref("address_id"), Column("voting_date", DateType(), not_null=True),
     Column("number_of_people_who_voted", IntegerType(), not_null=True),
     _label("type_of_votes", VOTE_TYPES, not_null=False)),
    primary_key=("elections_id",),
    foreign_keys={"address_id": ("registration_info", "registration_id")},
    checks=(Check("date_of_voting", "voting_date", f"voting_date > DATE'{EARLIEST_VOTING_DATE}'"),),
    serial="elections_id"))
_add(TableSpec(
    "people_elections",
    (_ref("passport_number"), _ref("elections_id")),
    foreign_keys={"passport_number": ("people_info", "passport_number"),
                  "elections_id": ("elections", "elections_id")},
    buckets_on=("passport_number", "elections_id")))
_add(TableSpec(
    "political_campaign_elections",
    (Column("political_campaign_id", LongType(), not_null=True),
     Column("elections_id", LongType(), not_null=True),
     Column("number_of_votes_for_candidates", IntegerType())),
    primary_key=("political_campaign_id", "elections_id"),
    foreign_keys={"political_campaign_id": ("political_campaign", "political_campaign_id"),
                  "elections_id": ("elections", "elections_id")},
    buckets_on=("political_campaign_id", "elections_id")))
_add(TableSpec(
    "campaign_volunteers",
    (_id("campaign_volunteers_id"), _text("name", 20), _text("surname", 20),
     Column("date_of_birth", DateType(), not_null=True), _label("gender", GENDERS),
     _text("roles", None, not_null=False), _text("phone_number", 20, not_null=False),
     _ref("political_campaign_id")),
    primary_key=("campaign_volunteers_id",),
    foreign_keys={"political_campaign_id": ("political_campaign", "political_campaign_id")},
    serial="campaign_volunteers_id"))
_add(TableSpec(
    "elections_campaign_volunteers",
    (Column("elections_id", LongType(), not_null=True),
     Column("campaign_volunteers_id", LongType(), not_null=True),
     Column("start_time", TimestampNTZType(), not_null=True),
     Column("end_time", TimestampNTZType(), not_null=True)),
    primary_key=("elections_id", "campaign_volunteers_id"),
    foreign_keys={"elections_id": ("elections", "elections_id"),
                  "campaign_volunteers_id": ("campaign_volunteers", "campaign_volunteers_id")},
    buckets_on=("elections_id", "campaign_volunteers_id")))
_add(TableSpec(
    "events",
    (_id("events_id"), _label("type_of_event", EVENT_TYPES, not_null=False),
     Column("number_of_spectators", IntegerType()),
     Column("number_of_mentions_on_social_networks", IntegerType()),
     Column("number_of_mentions_on_television", IntegerType()),
     Column("date_of_events", DateType())),
    primary_key=("events_id",), serial="events_id"))
_add(TableSpec(
    "campaign_volunteers_events",
    (_ref("events_id"), _ref("campaign_volunteers_id"),
     Column("start_time", TimestampNTZType(), not_null=True),
     Column("end_time", TimestampNTZType(), not_null=True)),
    foreign_keys={"events_id": ("events", "events_id"),
                  "campaign_volunteers_id": ("campaign_volunteers", "campaign_volunteers_id")},
    buckets_on=("events_id", "campaign_volunteers_id")))
_add(TableSpec(
    "events_campaign",
    (Column("events_id", LongType(), not_null=True),
     Column("political_campaign_id", LongType(), not_null=True)),
    primary_key=("events_id", "political_campaign_id"),
    foreign_keys={"events_id": ("events", "events_id"),
                  "political_campaign_id": ("political_campaign", "political_campaign_id")}))

# Parents before children; tables of one level do not depend on each other.
LOAD_ORDER: tuple[str, ...] = (
    "campaign_donors", "finances_income", "finances_campaign_donors",
    "political_party", "candidates", "political_campaign",
    "street", "city", "district", "district_street", "registration_info",
    "people_info", "elections",
    "people_elections", "political_campaign_elections", "campaign_volunteers",
    "elections_campaign_volunteers", "events", "campaign_volunteers_events", "events_campaign",
)

assert set(LOAD_ORDER) == set(TABLES)
