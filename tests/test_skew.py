"""Hot keys: one key holds a third of all rows; results stay exact and plans stay map-side reduced."""

import random

from chatlens.operators import audits, counts, members
from chatlens.schemas import MEMBER_SCHEMA
from tests.helpers import envelopes, message


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_member_id(spark):
    rng = random.Random(7)
    # Made-up directory: one id holds a third of the rows.
    rows = [("hot", f"n{rng.randrange(50)}", None, f"2024-01-{rng.randrange(1, 29):02d}", None)
            for _ in range(3000)]
    rows += [(f"id{i % 1000}", f"m{i}", "nick", None, None) for i in range(6000)]
    df = spark.createDataFrame(rows, MEMBER_SCHEMA).repartition(6)
    got = {r["member_id"]: r for r in members.current_members(df).collect()}
    hot = [r for r in rows if r[0] == "hot"]
    best_day = max(r[3] for r in hot)
    assert got["hot"]["joined_at"] == best_day
    assert got["hot"]["member_name"] == min(r[1] for r in hot if r[3] == best_day)
    assert len(got) == 1001
    plan = plan_text(members.current_members(df))
    assert "Window" not in plan and "partial_" in plan


def test_hot_user_and_hot_copies(spark):
    # Made-up messages: one account republishes the same payload 2,000 times.
    hot = message("2024-03-01 12:00:00", "bot", "same text")
    payloads = [hot] * 2000 + [message("2024-03-01 12:00:00", f"u{i % 300}", f"text {i}")
                               for i in range(4000)]
    env = envelopes(spark, payloads).repartition(6)
    from chatlens.operators.decode import decode_messages

    stats = {r["UserID"]: r["count"] for r in counts.user_stats(
        decode_messages(env, ["UserID"])).collect()}
    assert stats["bot"] == 2000 and sum(stats.values()) == 6000
    copies = audits.republished_messages(env).collect()
    assert [r["copies"] for r in copies if r["key"] == "bot"] == [2000]
    assert sum(r["copies"] for r in copies) == 2000
    assert "partial_count" in plan_text(audits.republished_messages(env))
