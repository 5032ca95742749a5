"""Test that a hot key with a third of the rows is split across tasks when broadcasts are off."""

import pytest

from basketlens.llm import credentials, linking, recipe, sharding, simhash, url_rules
from basketlens.sources.scratch import materialize
from tests.skew import measure_max_task_shuffle_rows

HOT_KEY_ROWS = 20_000


def one_bucket(docs):
    def make_similarity_predicate(values):
        return lambda left, right: left < right

    members_df = docs.selectExpr("xxhash64(text) AS bucket", "doc_id AS id")
    return linking.find_near_duplicate_components(
        members_df, lambda df: df.withColumn("value", df.id), make_similarity_predicate
    )


def one_host(docs):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'http://' || source || '/' || doc_id AS url"
    )
    return url_rules.apply_url_rules(
        pages_df, url_rules.create_rule_table(docs.sparkSession, recipe.URL_RULES)
    )


JOBS = {
    "bucket": one_bucket,
    "host": one_host,
    "secret": credentials.scan,
    "source": recipe.weighted_mix,
    "text": lambda docs: sharding.assign_shards(docs, 8, pool_items=2000),
    "fingerprint": lambda docs: simhash.assign_component_ids(
        docs.selectExpr("doc_id", "xxhash64(source) AS fingerprint")
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    # The hosts and tokens are synthetic test data.
    return materialize(
        spark.range(3 * HOT_KEY_ROWS, numPartitions=8).selectExpr(
            "xxhash64(id) AS doc_id",
            "md5(CAST(if(id % 3 = 0, 0, id) AS STRING)) AS text",
            "if(id % 3 = 0, 'hot.net', 'site' || id % 500 || '.test') AS source",
        )
    )


@pytest.mark.parametrize("group", JOBS)
def test_hot_key_is_split_across_tasks(spark, docs, large_tables, group):
    assert (
        measure_max_task_shuffle_rows(spark, lambda: materialize(JOBS[group](docs)))
        < 0.75 * HOT_KEY_ROWS
    )
