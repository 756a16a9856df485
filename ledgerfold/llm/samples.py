"""Bounded samples of labelled texts for fitting the small models of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, max_chars: int,
                   id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list]:
    """About ``per_label`` texts of each label, picked by a hash of the id, so every run picks the same.

    ``labels`` holds the allowed training ids and their label. Texts over ``max_chars`` characters are not used
    for fitting. Rows with a null id, label or text are ignored.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    chosen = known.filter(draw < share[F.col("label")]).dropDuplicates(["id"])
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .filter(F.length("text") <= max_chars).join(F.broadcast(chosen), "id")
             .select("text", "label", "id").limit(2 * per_label * len(counts)))
    rows = sorted(texts.collect(), key=lambda r: (str(r["id"]), r["text"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]
