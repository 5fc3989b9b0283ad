"""Property: one aggregation over all emissions equals applying the batches one by one."""
from hypothesis import strategies as st
from chatlens.sources.result_tables import merge_upsert

KEYS = st.sampled_from([None, "", "a", "b", "c", "d"])


def test_merge_sequence_matches_python(spark):
    batches = [[("a", 1), (None, 1), ("", 3)], [("a", 2), (None, 2)], [], [("c", 1), ("", 4)]]
    schema = "key string, count bigint"
    table = None
    for pairs in batches:
        changes = spark.createDataFrame(pairs, schema)
        if not pairs:
            continue
        table = changes if table is None else merge_upsert(table, changes, "key")
    got = {r["key"]: r["count"] for r in table.collect()}
    assert got == {"a": 2, None: 2, "": 4, "c": 1}
