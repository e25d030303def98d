"""Line layouts of the text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranked_line(rank: str, label: str, key: str, score_label: str, score: str) -> Column:
    """``<rank>\\t<label>:<key> <score_label>:<score>``, e.g. ``1\\tItem:123 Popularity:45``."""
    return F.format_string(f"%d\t{label}:%s {score_label}:%s", F.col(rank), F.col(key).cast("string"), F.col(score).cast("string"))


def item_line(rank: str = "rank", key: str = "item_id", score: str = "popularity") -> Column:
    """Ranked item report line: ``<rank>\\tItem:<id> Popularity:<n>``."""
    return ranked_line(rank, "Item", key, "Popularity", score)


def merchant_line(rank: str = "rank", key: str = "merchant_id", score: str = "popularity") -> Column:
    """Ranked merchant report line: ``<rank>\\tMerchant:<id> Popularity:<n>``."""
    return ranked_line(rank, "Merchant", key, "Popularity", score)


def word_line(rank: str = "rank", word: str = "word", n: str = "n") -> Column:
    """Ranked word report line: ``<rank>\\tword:<word> times:<n>``."""
    return ranked_line(rank, "word", word, "times", n)


def tuple_line(key: str = "item_id", score: str = "popularity") -> Column:
    """Tuple layout of a ranking: ``(<key>,<score>)``."""
    return F.format_string("(%s,%s)", F.col(key).cast("string"), F.col(score).cast("string"))


def pair_line(a: str = "person_a", b: str = "person_b", items: str = "friends") -> Column:
    """Common-friends report line: ``[<a>,<b>],\\t[<f1>,<f2>,...]``."""
    return F.concat(
        F.lit("["), F.col(a), F.lit(","), F.col(b), F.lit("],\t["), F.array_join(F.col(items), ","), F.lit("]")
    )


def centre_line(cluster: str = "cluster_id", center: str = "center") -> Column:
    """Cluster report line: ``<cluster_id>\\t<x>,<y>,...`` with coordinates as doubles."""
    coords = F.array_join(F.transform(F.col(center), lambda v: v.cast("string")), ",")
    return F.concat(F.col(cluster).cast("string"), F.lit("\t"), coords)
