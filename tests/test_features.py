"""TF-IDF features of made-up comments."""

from textmod.functions import lexicons as lx
from textmod.plans import features as P


def test_texts_are_cleaned_once_for_the_split_and_the_features(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "comment_id string, cleaned_text string, " + ", ".join(f"{l} int" for l in lx.LABELS)
    # Every comment comes twice, and no word is in all of them.
    rows = [(f"c{i}", ("good film", "bad film", "good end")[i % 3], *[i % 2] * 6) for i in range(30)] * 2
    monkeypatch.setattr(P, "clean_training_corpus", lambda *_: spark.createDataFrame(rows, schema).mapInArrow(passed, schema))
    found = P.build_tfidf_features(spark, "")
    terms = {"good film": 3, "bad film": 3, "good end": 3}
    assert found.count() == sum(terms[r[1]] for r in rows) and read.value == len(rows)
