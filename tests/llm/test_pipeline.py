"""Test the pipeline end to end with injected bad documents. The password is a dummy value."""

import corpus_pipeline
from flagwright.sources.tables import local_table
from tests.llm.support import DOCUMENT_SCHEMA, generate_text

GERMAN_SYLLABLES = "sch ung ei ch keit"


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {
        n: generate_text(n, 400, GERMAN_SYLLABLES) if n % 2 else generate_text(n, 400)
        for n in range(40)
    } | {40: generate_text(40, 220_000)}
    benchmark_text = generate_text(100, 14)
    dirty_texts = {
        100: None,
        102: "123 456",
        104: clean_texts[2].upper().replace("É", "é"),
        106: f"{clean_texts[40]} lo",
        108: f"{generate_text(101, 50)} {benchmark_text}. {generate_text(102, 50)}",
        110: f"{generate_text(103, 50)} password: made-up-123 {generate_text(104, 50)}",
    }
    rows = [
        (n, text, "de" if n % 2 else "en", "web", len(text or ""))
        for n, text in (clean_texts | dirty_texts).items()
    ]
    local_table(spark, rows + rows[:3], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    local_table(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = clean_texts | {
        110: dirty_texts[110].replace("password: made-up-123", "[REDACTED]")
    }
    assert sorted((row.doc_id, row.text) for row in mix if row.epoch == 0) == sorted(
        expected.items()
    )
    assert all(row.n_chars == len(row.text) for row in mix)
    assert (
        abs(
            sum(row.words for row in mix)
            - 1.5 * sum(len(text.split()) for text in expected.values())
        )
        <= 0.5
    )
    assert [row.position for row in mix] == sorted(row.position for row in mix)
