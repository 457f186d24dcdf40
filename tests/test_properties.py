"""Properties: upsert laws on generated tables, and results independent of partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from colloquy.operators import merge
from colloquy.operators import metrics as m
from tests.conftest import rows_of

KEY = ["id", "subreddit_id"]
SCHEMA = "id string, subreddit_id string, ups bigint, flair string"

# Small generated tables: few distinct ids so keys collide often.
keys = st.tuples(st.sampled_from(["p1", "p2", "p3", "p4"]), st.sampled_from(["t5_a", "t5_b"]))
values = st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.sampled_from(["", "Help", "help "])))
tables = st.dictionaries(keys, values, max_size=6)


def _df(spark, table):
    return spark.createDataFrame([(k[0], k[1], v[0], v[1]) for k, v in table.items()], SCHEMA)


@settings(max_examples=12, deadline=None)
@given(target=tables, source=tables)
def test_upsert_keys_are_the_union_and_source_wins(spark, target, source):
    out = merge.upsert(_df(spark, target), merge.unique_by_key(_df(spark, source), KEY), KEY).collect()
    got = {(r["id"], r["subreddit_id"]): (r["ups"], r["flair"]) for r in out}
    assert len(got) == len(out)
    assert set(got) == set(target) | set(source)
    for k, v in got.items():
        assert v == (source[k] if k in source else target[k])


def test_scores_do_not_depend_on_partitioning(spark, medium):
    posts = spark.read.parquet(f"{medium}/post_table.parquet")
    comments = spark.read.parquet(f"{medium}/comment_table.parquet")
    base = rows_of(m.author_influence(posts, comments).collect())
    for n in [1, 7]:
        spread = m.author_influence(posts.repartition(n), comments.repartition(n, "author_id"))
        assert rows_of(spread.collect()) == base
