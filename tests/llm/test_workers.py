import pyarrow as pa
import pytest

from skyledger.llm import workers
from skyledger.llm.bpe import codec
from skyledger.llm.queries import vocabulary_path
from tests.builders import values


def test_tokenizer_receives_untruncated_texts_in_bounded_batches(
    spark, settings, monkeypatch
):
    def measure_sizes(batches):
        for batch in batches:
            sizes = [[len(text.as_py()), batch.nbytes] for text in batch["text"]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": pa.array(sizes, pa.list_(pa.int32())),
                }
            )

    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "64MB"})
    monkeypatch.setattr(codec, "_encoding", lambda path: measure_sizes)
    docs = spark.range(0, 201, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a', if(id = 0, 5000000, 100000)) AS text"
    )
    lengths, batch_bytes = zip(
        *values(
            codec.round_trip(docs, vocabulary_path("word_bpe_49k.json")), "token_ids"
        )
    )
    assert sorted(lengths) == [100_000] * 200 + [5_000_000]
    assert max(batch_bytes) < 5_200_000


@pytest.mark.parametrize("rows", [0, 3])
def test_worker_releases_memory_before_and_after_each_task(spark, monkeypatch, rows):
    events, df = [], spark.range(1)
    monkeypatch.setattr(workers, "release_memory", lambda: events.append("released"))
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, task, schema: task)
    for batch in workers.map_batches(df, iter, "id long")(range(rows)):
        events.append(batch)
    assert events == ["released", *range(rows), "released"]
