import pytest

from tabletwin.llm import jobs
from tests.support import assert_same_rows, tuples
from tests.test_lost_executors import losing_shuffle_outputs


def shared_openings(spark, data_dir):
    return jobs.summarize_shared_prefixes(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.group_similar_documents,
        jobs.mine_collocations,
        shared_openings,
        *(
            pytest.param(job, marks=pytest.mark.thorough)
            for job in (
                jobs.archive_pages,
                jobs.find_benchmark_leaks,
                jobs.group_similar_embeddings,
                jobs.mix_sources,
                jobs.nearest_embeddings,
                jobs.pack_documents,
                jobs.scan_secrets,
                jobs.score_toxicity,
            )
        ),
    ],
)
def test_lost_shuffle_outputs_do_not_change_results(
    spark, larger_data_dir, configure, job
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    expected = tuples(job(spark, larger_data_dir))
    with losing_shuffle_outputs(spark) as retried:
        actual = tuples(job(spark, larger_data_dir))
    assert retried
    assert_same_rows(actual, expected)
