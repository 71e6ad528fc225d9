"""The stored identity lookup follows new and retired accounts."""

import datetime as dt
import glob

from workledger.operators import identity

DAYS = [dt.date(2026, 3, 2) + dt.timedelta(days=n) for n in range(3)]


def test_changes_persist_and_touch_only_their_buckets(spark, scratch):
    people = spark.createDataFrame(
        [(i, f"p{i}@x", 0, 0, None, DAYS[0]) for i in range(10, 400)]
        + [(1, "a@x", 0, 2, DAYS[1], DAYS[0]), (2, "b@x", 0, 0, None, DAYS[1]), (3, "c@x", 0, 2, DAYS[2], DAYS[2]),
           (4, "old@x", 0, 3, DAYS[1], DAYS[0] - dt.timedelta(days=9))],
        "id bigint, email string, listmode int, retire_to bigint, retire_date date, created date")

    def after(day):
        lookup = identity.update_lookup(identity.apply_identity_changes(people, day), scratch)
        return dict(map(tuple, lookup.collect())), set(glob.glob(f"{scratch}/*/*.parquet"))

    (first, files), (second, later), (third, _), (again, _) = map(after, [*DAYS, DAYS[2]])
    assert len(first) == 391 and 4 not in first
    assert {i: second[i] for i in (1, 2, 4)} == {1: 2, 2: 2, 4: 3}
    assert 0 < len(files - later) <= 3 < len(files & later)
    assert third == again == {**second, 3: 2}
