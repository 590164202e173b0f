"""Near-duplicates where many different texts share a template. All texts here are made up for the test."""

from delayflow.llm import neardup


def test_pairs_among_many_texts_of_one_template(spark):
    template = " ".join(f"t{i}" for i in range(180))
    pairs, singles = 150, 1200

    def text(i):  # two texts have similarity 0.75, those of a pair 0.81
        common = 8 if i < 2 * pairs else 0
        return " ".join([template, *(f"p{i // 2}x{k}" for k in range(common)), *(f"o{i}x{k}" for k in range(29 - common))])

    rows = [(i, text(i)) for i in range(2 * pairs + singles)]
    found = neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    classes = {row["doc_id"]: row["class_id"] for row in found.collect()}
    assert classes == {i: i - i % 2 if i < 2 * pairs else i for i in range(len(rows))}
