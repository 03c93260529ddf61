"""Detect communities of items that co-occur in baskets, without generating item pairs."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.operators.sizing import estimate_num_partitions
from triloom.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    lookup_join,
    reduce_per_key,
    with_salt,
)
from triloom.scratch import cached, materialize, materialize_with_metric
from triloom.session import configured

DEFAULT_ITERATIONS = 3

# Approximate ratio of a link's in-memory vote aggregate size to its stored size.
_VOTE_SIZE_FACTOR = 16

SendMessages = Callable[[DataFrame], DataFrame]


def detect_item_communities(
    links: DataFrame, passes: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return each ``item`` with its ``community`` and ``degree`` (number of baskets).

    Runs label propagation over ``links``, which must hold distinct, non-null ``basket`` and
    ``item`` pairs. Every item starts with a unique label. In each pass, baskets and then items
    adopt the neighbor label whose observed count most exceeds its expected count. A pass costs one
    row per link, regardless of basket size. Ties are broken by hash, so results are deterministic.
    """
    hot_keys = {side: HotKeys.of(links, side) for side in ("basket", "item")}
    num_partitions = estimate_num_partitions(links, _VOTE_SIZE_FACTOR)
    baskets = links.groupBy("basket").agg(F.count("*").alias("degree"))
    items, total_links = materialize_with_metric(
        links.groupBy("item").agg(F.count("*").alias("degree")), F.sum("degree")
    )

    def propagate_labels(
        labels: DataFrame, send: SendMessages, src: str, dst: str, seed: int
    ) -> DataFrame:
        def select_best_label(votes: DataFrame) -> DataFrame:
            degree = F.max("degree")
            volume_share = F.max("volume") / F.lit(total_links)
            surplus = (
                F.round(F.count("*") - degree * volume_share)
                .cast("bigint")
                .alias("surplus")
            )
            scores = votes.groupBy(dst, "community").agg(
                surplus, degree.alias("degree")
            )
            sort_key = F.struct("surplus", F.xxhash64(dst, "community", F.lit(seed)))
            best_label = F.max_by("community", sort_key).alias("community")
            return scores.groupBy(dst).agg(best_label, degree.alias("degree"))

        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        messages = lookup_join(
            labels.drop("degree"), volumes, "community", spread_by=src
        )
        received = send(messages).select(dst, "degree", "community", "volume")
        return materialize(
            reduce_per_key(
                received, dst, select_best_label, hot_keys[dst], num_partitions
            )
        )

    forward_links = lookup_join(
        links, baskets, "basket", spread_by="item", hot=hot_keys["basket"]
    )
    with _cache_links_by_key(
        forward_links, "item", "basket", hot_keys["item"], num_partitions
    ) as to_baskets:
        reverse_links = to_baskets(items.toDF("item", "size")).selectExpr(
            "basket", "item", "size AS degree"
        )
        with _cache_links_by_key(
            reverse_links, "basket", "item", hot_keys["basket"], num_partitions
        ) as to_items:
            labels = items.select(
                "item", F.xxhash64("item").alias("community"), "degree"
            )
            for seed in range(passes):
                labels = propagate_labels(labels, to_baskets, "item", "basket", seed)
                labels = propagate_labels(labels, to_items, "basket", "item", seed)
    return labels


@contextmanager
def _cache_links_by_key(
    links: DataFrame, src: str, dst: str, hot: HotKeys, num_partitions: int
) -> Iterator[SendMessages]:
    """Cache links partitioned by ``src`` and yield a join function that shuffles only messages."""
    salted = (
        with_salt(links, src, dealt=hot.weights, spread_by=dst)
        if hot.weights
        else links
    )
    join_keys = [src, SALT_COLUMN] if hot.weights else [src]
    partitioned = salted.repartition(num_partitions, *join_keys).sortWithinPartitions(
        *join_keys
    )

    def send_messages(messages: DataFrame) -> DataFrame:
        replicated = (
            with_salt(messages, src, copied=hot.weights) if hot.weights else messages
        )
        return partitioned.join(replicated.hint("merge"), join_keys).drop(SALT_COLUMN)

    with ExitStack() as stack:
        # Downstream plans can reuse the cached partitioning only if it is planned without AQE.
        with configured(links.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            stack.enter_context(cached(partitioned))
        yield send_messages
