"""Operators and rule checks on small rows made up for the test."""

from pyspark.sql import functions as F

from pollbook.model import TABLES
from pollbook.operators.constraints import check, foreign_key, primary_key, row_rules, unique
from pollbook.operators.guards import missing
from pollbook.operators.keys import assign_ids, first_per_key
from pollbook.operators.lookups import left_lookup, match_counts
from pollbook.sources.store import CampaignStore


def test_ids_are_gapless_ordered_and_independent_of_partitioning(spark):
    store = CampaignStore(spark)
    base = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("seq"), (F.col("id") % 3).alias("k"))
    results = []
    for parts in (1, 16):
        df = base.repartition(parts)
        out = assign_ids(df, "new_id", ["seq", "k"], 41, store.stage, partitions=parts)
        results.append(sorted((r.seq, r.k, r.new_id) for r in out.collect()))
    assert results[0] == results[1]
    ids = [r[2] for r in results[0]]
    assert ids == list(range(42, 542))


def test_first_per_key_keeps_lowest_order_and_all_null_keys(spark):
    df = spark.createDataFrame(
        [(3, "A", "x"), (1, "A", "y"), (2, "B", "z"), (4, None, "n1"), (5, None, "n2")],
        "ref long, key string, payload string")
    got = sorted(tuple(r) for r in first_per_key(df, ["key"], ["ref"]).collect())
    assert got == [(1, "A", "y"), (2, "B", "z"), (4, None, "n1"), (5, None, "n2")]


def test_guard_never_matches_null(spark):
    batch = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "ref long, key string")
    stored = spark.createDataFrame([("A",), (None,)], "key string")
    assert sorted(r.ref for r in missing(batch, stored, ["key"]).collect()) == [2, 3]


def test_lookup_fans_out_and_counts_matches(spark):
    batch = spark.createDataFrame([(1, "A"), (2, "C"), (3, None)], "ref long, key string")
    dim = spark.createDataFrame([("A", 10), ("A", 11), ("B", 12)], "key string, id long")
    joined = sorted((r.ref, r.id) for r in left_lookup(batch, dim, ["key"]).collect())
    assert joined == [(1, 10), (1, 11), (2, None), (3, None)]
    counted = {r.ref: (r.m_matches, r.m_id) for r in match_counts(batch, dim, ["key"], "id", "m").collect()}
    assert counted == {1: (2, None), 2: (0, None), 3: (0, None)}


def test_rules_find_injected_violations(spark):
    spec = TABLES["finances_campaign_donors"]
    # Amounts 0 and -1 break the check; NULL breaks only NOT NULL; 0.01 passes.
    df = spark.createDataFrame([(1, 1, 0.0), (2, 1, -1.0), (3, 1, None), (4, 1, 0.01)],
                               "financial_income_id long, campaign_donor_id long, amount_of_income float")
    found = sorted((r.row_key, r.constraint_name) for r in row_rules(df, spec).collect())
    assert found == [("1", "positive_income"), ("2", "positive_income"), ("3", "not_null_amount_of_income")]


def test_length_rule_cuts_trailing_spaces_only(spark):
    spec = TABLES["street"]
    df = spark.createDataFrame([(1, "a" * 20), (2, "a" * 21), (3, "a" * 20 + "  ")], "street_id long, street_name string")
    assert [r.row_key for r in row_rules(df, spec).collect()] == ["2"]


def test_label_rule_is_case_sensitive_and_passes_null(spark):
    spec = TABLES["elections"]
    df = spark.createDataFrame(
        [(1, 1, "2011-02-13", 5, "Online"), (2, 1, "2011-02-13", 5, None), (3, 1, "2000-01-01", 5, "online")],
        "elections_id long, address_id long, voting_date string, number_of_people_who_voted int, type_of_votes string"
    ).withColumn("voting_date", F.to_date("voting_date"))
    found = sorted((r.row_key, r.constraint_name) for r in row_rules(df, spec).collect())
    assert found == [("1", "label_type_of_votes"), ("3", "date_of_voting")]


def test_key_rules(spark):
    batch = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    stored = spark.createDataFrame([(2,), (3,)], "id long")
    found = sorted((r.constraint_name, r.row_key) for r in primary_key(batch, stored, "t", ["id"]).collect())
    assert found == [("primary_key_duplicate", "1"), ("primary_key_null", "NULL"), ("primary_key_stored", "2")]
    names = spark.createDataFrame([("Alpha",), ("ALPHA",)], "name string")
    assert unique(names, None, "political_party", "name").count() == 0
    refs = spark.createDataFrame([(1,), (None,), (9,)], "p long")
    parents = spark.createDataFrame([(1,)], "p long")
    assert [r.value for r in foreign_key(refs, "t", "p", parents, "p").collect()] == ["9"]
    assert check(refs, "t", "c", F.col("p") < 5, F.col("p")).count() == 1


def test_omitted_column_takes_default_but_null_stays(spark):
    from pollbook.model import TABLES
    from pollbook.sources.store import with_defaults

    spec = TABLES["campaign_donors"]
    omitted = spark.createDataFrame([(1, 5, "Firm", "legal entity")],
                                    "campaign_donors_id long, bank_book_number long, name string, type_of_donor string")
    assert with_defaults(omitted, spec).first().surname == "This is a company"
    explicit = spark.createDataFrame([(1, 5, "Firm", None, "legal entity")],
                                     "campaign_donors_id long, bank_book_number long, name string, surname string, "
                                     "type_of_donor string")
    assert with_defaults(explicit, spec).first().surname is None
