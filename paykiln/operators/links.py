"""Graph analysis of payers linked by shared devices.

A *payer* is a card code with a billing region, and a *device* is a model name with two network
codes. A transaction and an identity record with the same split and key form an edge between the
two, provided that none of the five values is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from paykiln.layout import CARD, DEVICE_MODEL, LABEL, PAYMENT_KEY, REGION
from paykiln.operators.graph import connected_components, find_nearest_sources
from paykiln.operators.joins import salted_lookup_join
from paykiln.operators.stacking import union_all
from paykiln.storage.scratch import materialize

DEVICE_KEY_COLUMNS = (DEVICE_MODEL, "id_19", "id_20")


def _encode_payer_id() -> Column:
    """Pack card and region, both small integers, into one 64-bit ID that sorts like the pair."""
    card, region = (col(name).cast("int").cast("bigint") for name in (CARD, REGION))
    return (shiftleft(card, 32) + (region + 2**31)).alias("payer")


def _decode_payer_id(payer_col: str, prefix: str = "") -> list[Column]:
    region = col(payer_col).bitwiseAND(2**32 - 1) - 2**31
    return [
        shiftright(payer_col, 32).alias(prefix + CARD),
        region.cast("double").alias(prefix + REGION),
    ]


def build_payer_device_edges(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Return the distinct (``payer``, ``device``) pairs."""
    payers = transactions.select(*PAYMENT_KEY, _encode_payer_id()).dropna().distinct()
    devices = identity.select(*PAYMENT_KEY, *DEVICE_KEY_COLUMNS).dropna().distinct()
    edges = (
        payers.join(devices, list(PAYMENT_KEY))
        .select("payer", *DEVICE_KEY_COLUMNS)
        .distinct()
    )
    return materialize(
        edges.select("payer", struct(*DEVICE_KEY_COLUMNS).alias("device")), "links"
    )


def _get_fraud_payers(transactions: DataFrame) -> DataFrame:
    return transactions.where(col(LABEL) == 1).select(_encode_payer_id()).dropna()


def find_payer_groups(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Assign each linked payer to its connected component in the payer-device graph.

    Each group is identified by its smallest payer and includes counts of its payers, devices and
    payers with known fraud.
    """
    edges = build_payer_device_edges(transactions, identity)
    # Connect each device's payers to its smallest payer, which needs only one edge per payer.
    anchors = edges.groupBy("device").agg(F.min("payer").alias("anchor"))
    edges_with_anchor = salted_lookup_join(
        edges, anchors, ["device"], "inner", spread_by="payer"
    )
    payer_edges = edges_with_anchor.select("payer", "anchor").toDF("a", "b")
    components = connected_components(payer_edges).withColumnRenamed("node", "payer")

    payer_attributes = [
        edges.select("payer", lit(True).alias("linked")),
        anchors.select(col("anchor").alias("payer"), lit(1).alias("devices")),
        _get_fraud_payers(transactions).withColumn("fraud", lit(True)),
        components,
    ]
    payers = materialize(
        union_all(payer_attributes, allow_missing=True)
        .groupBy("payer")
        .agg(
            coalesce(F.max("component"), "payer").alias("component"),
            count("devices").alias("devices"),
            bool_or("fraud").alias("fraud"),
            bool_or("linked").alias("linked"),
        )
        .where("linked"),
        "payers",
    )
    groups = payers.groupBy("component").agg(
        F.min("payer").alias("smallest"),
        count("*").alias("payer_count"),
        F.sum("devices").alias("device_count"),
        count("fraud").alias("fraud_payers"),
    )
    return salted_lookup_join(
        payers, groups, ["component"], "inner", spread_by="payer"
    ).select(
        *_decode_payer_id("payer"),
        *_decode_payer_id("smallest", "group_"),
        "payer_count",
        "device_count",
        "fraud_payers",
    )


def compute_distance_to_fraud(
    transactions: DataFrame, identity: DataFrame
) -> DataFrame:
    """Compute each linked payer's ``hops`` over shared devices to the nearest payer with fraud.

    The distance and source columns are null if no such payer is reachable.
    """
    edges = build_payer_device_edges(transactions, identity).toDF("node", "hub")
    payers = edges.select("node").distinct()
    sources = payers.join(
        _get_fraud_payers(transactions).toDF("node").distinct(), "node"
    )
    return payers.join(find_nearest_sources(edges, sources), "node", "left").select(
        *_decode_payer_id("node"), "hops", *_decode_payer_id("source", "source_")
    )
