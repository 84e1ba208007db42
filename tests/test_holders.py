"""Orders and series of each holder's payments, on payments made up for the tests."""

import datetime as dt
import random

from cardlens.operators import holders

SCHEMA = "client struct<id: long, name: string, ccc: long>, date date, amount double, description string, geolocation struct<city: string>"
DAY = dt.date(2025, 1, 1)


def payments(spark, rows):
    """From (name, account, day, amount, description, city)."""
    return spark.createDataFrame([((k, name, ccc), DAY + dt.timedelta(day), amount, text, (city,)) for k, (name, ccc, day, amount, text, city) in enumerate(rows)], SCHEMA)


def test_running_spend_of_one_dominant_holder(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["Ana"] * 8 + ["Ben", "Eva"]), 1, rng.randrange(200), float(rng.randrange(-50, 100)), "x", "y") for _ in range(600)]
    got = {r["id"]: (r["payment_no"], r["running_total"]) for r in holders.holder_running_spend(payments(spark, rows)).collect()}
    want, number, total = {}, {}, {}
    for k in sorted(range(len(rows)), key=lambda k: (rows[k][2], k)):
        name = rows[k][0]
        number[name], total[name] = number.get(name, 0) + 1, total.get(name, 0.0) + rows[k][3]
        want[k] = (number[name], total[name])
    assert got == want


def test_weekly_and_monthly_series(spark):
    weekly, monthly = [0, 7, 15, 21, 21], [0, 31, 59, 90, 120]
    rows = [("Ana", 1, day, 2.0, "gym", "x") for day in weekly] + [("Ana", 1, day, 9.0, "rent", "x") for day in monthly]
    # A date may end one series and begin the next; three dates are too few.
    rows += [("Ben", 1, day, 1.0, "gym", "x") for day in [0, 7, 14, 21, 50, 80, 110]] + [("Eva", 1, day, 1.0, "gym", "x") for day in [0, 7, 14, 23, 30]]
    got = {(r["name"], r["description"], r["every"], (r["first_date"] - DAY).days, (r["last_date"] - DAY).days, r["dates"], r["amount_total"]) for r in holders.recurring_payments(payments(spark, rows)).collect()}
    assert got == {("Ana", "gym", "week", 0, 21, 4, 10.0), ("Ana", "rent", "month", 0, 120, 5, 45.0), ("Ben", "gym", "week", 0, 21, 4, 4.0), ("Ben", "gym", "month", 21, 110, 4, 4.0)}


def test_overlapping_stays_count_once(spark):
    """Two stays of three months in common are one overlap; a stay that ends the day before another begins is none."""
    rows = [("Ana", 1, day, 1.0, "x", "Rome") for day in range(0, 90, 7)] + [("Ana", 1, day, 1.0, "x", "Oslo") for day in range(3, 90, 7)]
    rows += [("Ana", 1, 88, 1.0, "x", "Bern"), ("Ben", 1, 5, 1.0, "x", "Oslo"), ("Ben", 1, 5, 1.0, "x", "Rome"), ("Ben", 1, 40, 1.0, "x", "Rome"), ("Ben", 1, 40, 1.0, "x", "Oslo"), ("Eva", 1, 1, 1.0, "x", "Oslo"), ("Eva", 1, 2, 1.0, "x", "Rome")]
    got = {tuple(r) for r in holders.overlapping_city_activity(payments(spark, rows)).collect()}
    assert got == {("Oslo", "Rome", 3, 2)}


def test_sessions_of_parts_are_those_of_all_payments(spark):
    """In whatever parts the payments come; exactly an hour still joins."""
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    rows = [(rng.choice("ab"), 1, start + dt.timedelta(minutes=30 * rng.randrange(1500)), rng.randrange(3)) for _ in range(500)]
    want = set()
    for name in "ab":
        times = sorted(t for n, _, t, _ in rows if n == name)
        first = 0
        for k in range(1, len(times) + 1):
            if k == len(times) or times[k] - times[k - 1] > dt.timedelta(hours=1):
                want.add((name, 1, times[first], times[k - 1], k - first, float(k - first)))
                first = k
    single = spark.createDataFrame([(n, c, t, t, 1, 1.0, part) for n, c, t, part in rows], "name string, ccc long, session_start timestamp, session_end timestamp, transactionsCount long, amount_total double, part int")
    merged = [holders.merge_sessions(single.where(f"part = {part}").drop("part")) for part in range(3)]
    got = holders.merge_sessions(merged[0].unionByName(merged[1]).unionByName(merged[2]))
    columns = ["name", "ccc", "session_start", "session_end", "transactionsCount", "amount_total"]
    assert got.columns == columns and {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_dates_of_a_series_are_sorted_once(spark):
    plan = holders.recurring_payments(payments(spark, [("Ana", 1, 0, 1.0, "rent", "y")]))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 2 and "every" not in plan[plan.index("Window [") :]
