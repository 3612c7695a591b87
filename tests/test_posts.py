"""Post jobs: expected-result SQL, deduplication laws and the timeline order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestone.plans import posts
from tests.compare import assert_same

CASES = [
    (posts.post_regions, posts.POST_REGIONS_SQL),
    (posts.json_path_fields, posts.JSON_PATH_FIELDS_SQL),
    (posts.json_tuple_fields, posts.JSON_TUPLE_FIELDS_SQL),
    (posts.us_region_lookup, posts.STATE_TEXT_REGIONS_SQL),
    (posts.post_region_counts, posts.POST_REGION_COUNTS_SQL),
    (posts.top_authors, posts.TOP_AUTHORS_SQL),
    (posts.author_timeline, posts.AUTHOR_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_ingest_accounts_for_every_row(spark, sf001):
    kept = posts.post_ingest(spark, sf001)
    landed = spark.read.parquet(f"{sf001}/post_json.parquet")
    n_kept = kept.count()
    assert kept.select("line_id").distinct().count() == n_kept
    # kept rows are the first copy of each distinct JSON value
    assert n_kept == posts.posts(landed).select("doc_key").distinct().count()
    assert dict(zip(kept.columns, [f.dataType.simpleString() for f in kept.schema.fields]))["landed_at"] == "timestamp_ntz"


def test_region_counts_sum_to_distinct_posts(spark, sf001):
    counts = posts.post_region_counts(spark, sf001)
    total = counts.agg(F.sum("posts")).first()[0]
    landed = spark.read.parquet(f"{sf001}/post_json.parquet")
    assert total == posts.posts(landed).select("doc_key").distinct().count()


def test_top_authors_order(spark, sf001):
    rows = posts.top_authors(spark, sf001).collect()
    assert len(rows) == 5
    keys = [(-r.posts, r.user_id) for r in rows]
    assert keys == sorted(keys)


def test_timeline_is_ordered_and_single_author(spark, sf001):
    rows = posts.author_timeline(spark, sf001).collect()
    assert rows and len({r.name for r in rows}) == 1
    dated = [r.createddate for r in rows if r.createddate is not None]
    assert dated == sorted(dated)
    assert all(r.createddate is None for r in rows[len(dated):])
