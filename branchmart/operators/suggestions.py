"""Suggests to clients what others who buy the same articles also buy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.session import checkpoint_root

# Purchases that one group of items holds, about; a task has two groups in memory.
GROUP_PURCHASES = 4_000_000
# Offers that a task gathers before it keeps only the best of each client.
OFFERS_AT_ONCE = 200_000


def _flat(baskets: pa.Table, clients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clients and items of baskets, one entry per purchase."""
    items = baskets["items"].combine_chunks()
    return np.repeat(clients, items.value_lengths().to_numpy()), items.flatten().to_numpy(zero_copy_only=False)


def _runs(keys: np.ndarray, n: int) -> np.ndarray:
    """Where the entries of each of ``n`` keys begin once they are sorted by key, and where the last end."""
    return np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=n))])


def _first_new(place: np.ndarray, buyer: np.ndarray, buyers: int, companions: int, most: int) -> np.ndarray:
    """For each buyer the first ``most`` places among an item's companions that hold nothing they own.

    ``place`` and ``buyer`` tell what is owned. The j-th free place is j plus
    the owned ones with at most j free places before them. Few places from the
    front usually do; more are looked at while a buyer owns too many of them.
    """
    width = 4 * most
    while True:
        near = place < width
        owned = np.sort(buyer[near] * width + place[near])
        who, where = np.divmod(owned, width)
        free_before = where - (np.arange(len(owned)) - _runs(who, buyers)[who])
        few = free_before < most
        skipped = np.bincount(who[few] * most + free_before[few], minlength=buyers * most).reshape(buyers, most)
        first = np.arange(most) + np.cumsum(skipped, axis=1)
        if width >= companions or first.max() < width:
            return first
        width *= 4


def _best(offers: list[np.ndarray], most: int) -> list[np.ndarray]:
    """The ``most`` best offers of each client, with the best reason for each."""
    client, other, item, common, share = offers
    order = np.lexsort((item, -common, -share, other, client))
    client, other = client[order], other[order]
    order = order[np.concatenate([[True], (client[1:] != client[:-1]) | (other[1:] != other[:-1])])[:len(order)]]
    client, other, item, common, share = (a[order] for a in offers)
    order = np.lexsort((other, -common, -share, client))
    client = client[order]
    order = order[np.arange(len(order)) - np.searchsorted(client, client) < most]
    return [a[order] for a in (client, other, item, common, share)]


def _offers(bought: pa.Table, offered: pa.Table, most: int, min_common: int) -> pa.Table:
    """What items of one group speak for in another: each client's best offers.

    Of an item's companions, a client needs only the first ``most`` that they
    don't own: these come before all later ones, whatever else speaks for those.
    """
    names = pa.chunked_array(bought["client"].chunks + offered["client"].chunks,
                             bought["client"].type).combine_chunks().dictionary_encode()
    codes = names.indices.to_numpy().astype(np.int64)
    clients, items = _flat(bought, codes[:len(bought)])
    owners, owned = _flat(offered, codes[len(bought):])
    items, item_codes = np.unique(items, return_inverse=True)
    others, owned = np.unique(owned, return_inverse=True)
    baskets = np.split(owned[np.argsort(owners, kind="stable")], _runs(owners, len(names.dictionary))[1:-1])
    clients, begins = clients[np.argsort(item_codes, kind="stable")], _runs(item_codes, len(items))
    found, gathered, kept = [], 0, [np.empty(0, np.int64)] * 4 + [np.empty(0)]
    enough = np.zeros(len(names.dictionary))  # the share of each client's last offer, once they have all
    for item in range(len(items)):
        buyers = clients[begins[item]:begins[item + 1]]
        common = np.bincount(np.concatenate([baskets[c] for c in buyers]), minlength=len(others))
        companions = np.flatnonzero(common >= min_common)
        share = common / len(buyers)
        buyers = buyers[enough[buyers] <= share[companions].max(initial=-1)]
        if not len(buyers):
            continue
        theirs = [baskets[c] for c in buyers]
        companions = companions[share[companions] >= enough[buyers].min()]
        companions = companions[np.argsort(-common[companions], kind="stable")]
        place = np.full(len(others), np.iinfo(np.int64).max)
        place[companions] = np.arange(len(companions))
        first = _first_new(place[np.concatenate(theirs)], np.repeat(np.arange(len(buyers)), [len(b) for b in theirs]),
                           len(buyers), len(companions), most)
        buyer, choice = np.nonzero(first < len(companions))
        other = companions[first[buyer, choice]]
        better = share[other] >= enough[buyers[buyer]]
        buyer, other = buyer[better], other[better]
        found.append([buyers[buyer], other, np.full(len(other), item), common[other], share[other]])
        gathered += len(other)
        if gathered > OFFERS_AT_ONCE:
            kept, found, gathered = _best([np.concatenate(a) for a in zip(kept, *found)], most), [], 0
            last = _runs(kept[0], len(enough))[1:] - 1
            full = np.bincount(kept[0], minlength=len(enough)) == most
            enough[full] = kept[4][last[full]]
    client, other, item, common, share = _best([np.concatenate(a) for a in zip(kept, *found)], most)
    kind = bought["items"].type.value_type
    return pa.table({"client": names.dictionary.take(pa.array(client)), "other": pa.array(others[other], kind),
                     "item": pa.array(items[item], kind), "common": common, "share": share})


def suggest_items(purchases: DataFrame, client: str, item: str, most: int = 10, min_common: int = 5) -> DataFrame:
    """Up to ``most`` items per client that they don't buy, each with the bought item that speaks for it.

    An item speaks for another when at least ``min_common`` clients buy both,
    by the share of its buyers who do. Returns (client, position, item,
    because_of, common, share); rows without client or item are ignored, and
    repeated ones count once.

    Pairs of items grow with the square of a basket, so they are never stored
    or shuffled. Items are dealt into groups, and a task gets the baskets of two
    groups, counts their pairs item by item and passes on only the best offers.
    """
    checkpoint_root(purchases.sparkSession)
    bought = purchases.select(F.col(client).alias("client"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    groups = 4 + bought.count() // GROUP_PURCHASES
    baskets = (bought.groupBy("client", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
               .agg(F.collect_list("item").alias("items")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    # more partitions than pairs of groups, so that few tasks get several
    mine, theirs = (baskets.select("client", "items", F.col("group").alias(own), every.alias(partner))
                    .repartition(4 * groups * groups, "mine", "theirs").groupBy("mine", "theirs")
                    for own, partner in (("mine", "theirs"), ("theirs", "mine")))
    kinds = {f.name: f.dataType for f in bought.schema.fields}
    schema = T.StructType([T.StructField("client", kinds["client"]), T.StructField("other", kinds["item"]),
                           T.StructField("item", kinds["item"]), T.StructField("common", T.LongType()),
                           T.StructField("share", T.DoubleType())])
    offers = (mine.cogroup(theirs).applyInArrow(lambda left, right: _offers(left, right, most, min_common), schema)
              .groupBy("client", "other")
              .agg(F.max(F.struct("share", "common", (-F.col("item")).alias("minus_item"))).alias("best")))
    position = F.row_number().over(Window.partitionBy("client").orderBy(F.desc("best.share"), F.desc("best.common"), "other"))
    return (offers.withColumn("position", position).where(F.col("position") <= most)
            .select(F.col("client").alias(client), "position", F.col("other").alias(item),
                    (-F.col("best.minus_item")).alias("because_of"), "best.common", "best.share"))
