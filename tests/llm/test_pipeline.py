from collections import Counter

import corpus_pipeline
from tabletwin.runtime import materialize_by_column
from tests.llm.support import table
from tests.llm.test_jaccard import brute_force
from tests.llm.test_pii import reference_redact
from tests.llm.test_secret_scan import brute_force as secrets_in
from tests.support import frame, read_pandas_table, tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    edge_cases = [
        (900, None, None, None, None),
        (901, "", "en", "src0", 0),
        *[(902, "said twice", "en", None, 10)] * 2,
    ]
    # The password is a fake test value.
    edge_cases.append(
        (
            903,
            " ".join(f"w{n}" for n in range(60_000)) + " password=madeup1",
            "en",
            "src0",
            None,
        )
    )
    docs_df = table(
        spark,
        tuples(spark.read.parquet(f"{data_dir}/documents.parquet")) + edge_cases,
        SCHEMA,
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_by_column(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    _, non_toxic, deduplicated, redacted, mixed, packed = map(frame, results)

    labels = read_pandas_table(data_dir, "labels")
    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] == 1 and retention_rate[1] < 0.5

    clusters = brute_force(
        list(zip(non_toxic.doc_id, non_toxic.text)),
        corpus_pipeline.jaccard.SimilarityConfig(),
    )
    assert sorted(deduplicated.doc_id) == sorted(
        {component for _, _, component, _ in clusters}
    )

    texts = dict(zip(redacted.doc_id, redacted.text))
    assert texts == {
        n: reference_redact(text, secrets_in(text))
        for n, text in zip(deduplicated.doc_id, deduplicated.text)
    }
    assert texts[903].endswith(" [ASSIGN]") and not any(map(secrets_in, texts.values()))
    assert redacted.text.str.contains(
        "[EMAIL]", regex=False
    ).any() and redacted.n_chars.equals(redacted.text.str.len())

    assert set(Counter(mixed.doc_id).values()) == {1, 2} and mixed.text.tolist() == [
        texts[n] for n in mixed.doc_id
    ]
    assert Counter(packed.doc_id[packed.start == 0]) == Counter(mixed.doc_id)


def test_empty_corpus_returns_no_sequences(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
