"""Identity groups, profile changes, contacts and published reports, over whole tables and small invented ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from reference_rows import data_dir

from buyerlens.functions import crowds
from buyerlens.operators.identities import identity_groups
from buyerlens.operators.profile import PROFILE_COLUMNS, customer_profile
from buyerlens.operators.cohorts import cohort_table
from buyerlens.plans import churn, customers, published, rfm
from buyerlens.sources import tables
from buyerlens.sources.ingest import current_lines

SHOPPERS = "customerkey long, givenname string, surname string, birthday date, email string"


def grouped(rows) -> set[tuple[int, int, int]]:
    """Persons found by merging labels until nothing changes."""
    by_value = defaultdict(list)
    for key, given, last, born, email in rows:
        given, last, email = ((v or "").strip().lower() for v in (given, last, email))
        if email:
            by_value[email].append(key)
        if given and last and born:
            by_value[given, last, born].append(key)
    person = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for keys in by_value.values():
            least = min(person[k] for k in keys)
            for k in keys:
                changed |= person[k] != least
                person[k] = least
    sizes = Counter(person.values())
    return {(k, p, sizes[p]) for k, p in person.items()}


@pytest.mark.parametrize("crowded", [1000, 2])
def test_identities_over_long_chains_and_shared_addresses(spark, monkeypatch, crowded):
    monkeypatch.setattr(crowds, "CROWDED", crowded)
    born = dt.date(1990, 1, 2)
    # Invented shoppers: a chain of 40 by e-mail and name in turns, an address shared by 60, and odd values.
    chain = [(1000 - i, f"N{(i + 1) // 2}", "Chain", born, f" C{i // 2}@x.example ") for i in range(40)]
    shared = [(2000 + i, f"S{i}", "Crowd", born, "desk@x.example") for i in range(60)]
    odd = [(1, None, "A", born, ""), (2, None, "A", born, None), (3, "É", "B", born, "\t"), (4, "é ", "b", born, None),
           (5, "E", "b", born, None), (6, "É", "B", None, None), (7, "a", "b c", born, None), (8, "a b", "c", born, None)]
    rows = chain + shared + odd
    found = identity_groups(spark.createDataFrame(rows, SHOPPERS).repartition(5)).collect()
    assert {tuple(r) for r in found} == grouped(rows) and len(found) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_of_whole_table(spark, folder):
    columns = ["customerkey", "givenname", "surname", "birthday", "email"]
    rows = [tuple(r) for r in tables.shoppers(spark, data_dir(folder)).select(*columns).collect()]
    found = {tuple(r) for r in customers.shopper_identity_groups(spark, data_dir(folder)).collect()}
    assert found == grouped(rows)


def test_changes_turn_old_profiles_into_new_ones(spark, tmp_path):
    folder, since = data_dir("sf0.001"), dt.datetime(2025, 6, 1)
    lines, shoppers = tables.order_lines(spark, folder), tables.shoppers(spark, folder)

    def profiles(copies):
        built = customer_profile(cohort_table(current_lines(copies)), shoppers).select(*PROFILE_COLUMNS)
        return {r.customerkey: tuple(r) for r in built.collect()}

    now, new = profiles(lines.where(F.col("loaded_at") < F.lit("2025-06-01").cast("timestamp"))), profiles(lines)
    assert now != new
    for _ in range(2):  # the second run replaces the changes of the first
        changes = customers.crm_profile_changes(spark, folder, since, str(tmp_path))
    changes = changes.collect()
    assert len(changes) == len({c.customerkey for c in changes})
    for c in changes:
        assert (c.change == "added") == (c.customerkey not in now) and (c.change == "removed") == (c.customerkey not in new)
        now.pop(c.customerkey, None)
        if c.change != "removed":
            now[c.customerkey] = tuple(c[f] for f in PROFILE_COLUMNS)
    assert now == new
    assert customers.crm_profile_changes(spark, folder, dt.datetime(2100, 1, 1), str(tmp_path)).collect() == []


def test_reports_read_from_the_published_name(spark, tmp_path):
    folder = data_dir("sf0.001")
    rows = {r.report: r for r in published.named_cohort_reports(spark, folder, out_dir=str(tmp_path)).collect()}
    assert len(rows) == 6
    for r in rows.values():
        tolerance = r.report_rows if r.report in ("rfm_segment_summary", "new_vs_returning_monthly") else 0
        assert abs(r.report_total - r.table_total) <= tolerance and r.report_rows > 0
    day = dt.date(2023, 1, 31)
    published.named_cohort_reports(spark, folder, day, out_dir=str(tmp_path))
    for report, job in (("churn_by_cohort", churn.churn_by_cohort), ("rfm_segment_summary", rfm.rfm_segment_summary)):
        written = spark.read.parquet(f"{tmp_path}/cohort_analysis_reports/{report}")
        assert sorted(map(str, written.collect())) == sorted(map(str, job(spark, folder, day).collect()))


def test_one_contact_for_each_address(spark):
    folder = data_dir("sf0.01")
    contacts = customers.win_back_contacts(spark, folder).collect()
    addresses = [c.email for c in contacts]
    assert contacts and len({a.strip().lower() for a in addresses}) == len(addresses)
    email = {r.customerkey: (r.email or "").strip().lower() for r in tables.shoppers(spark, folder).collect()}
    best = {}
    for r in rfm.rfm_segments(spark, folder).collect():
        if r.segment in customers.WIN_BACK_SEGMENTS and email.get(r.customerkey):
            rank = (r.monetary is not None, r.monetary or 0, -r.customerkey)
            best[email[r.customerkey]] = max(best.get(email[r.customerkey], rank), rank)
    assert {c.email: c.customerkey for c in contacts} == {a: -rank[2] for a, rank in best.items()}
