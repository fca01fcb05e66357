"""Groups of accounts that several shared devices and postcodes tie together.

A single shared device or postcode is often chance, and chains of such links blur into one large component.
Here only accounts that share at least two identifiers with such a group count, and only identifiers that
several of these accounts use. That core is found by peeling: what falls short goes, which can make others
fall short, until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_text
from orderlens.operators import rings
from orderlens.session import checkpoint_root

MOST_ACCOUNTS = 100
LEAST_IDENTIFIERS = 2
LEAST_ACCOUNTS = 5


def identifier_links(users: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (user_id, identifier): devices of accounts and sessions, home and delivery postcodes."""
    devices = rings.user_device_links(users, sessions).select("user_id", F.col("device_id").alias("value"), F.lit("device").alias("kind"))
    postcodes = [df.select("user_id", strip_text(c).alias("value"), F.lit("postcode").alias("kind")) for df, c in ((users, "home_pincode"), (orders, "shipping_pincode"))]
    links = devices.union(postcodes[0]).union(postcodes[1]).where("user_id IS NOT NULL AND value NOT IN ('', 'unknown')")
    return links.select("user_id", F.concat_ws(":", "kind", "value").alias("identifier")).distinct()


def _with_enough(links: DataFrame, key: str, least: int, most: int | None = None) -> DataFrame:
    sizes = links.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    sizes = sizes if most is None else sizes.where(F.col("n") <= most)
    return links.join(sizes.select(key), key, "left_semi")


def core_links(links: DataFrame, identifiers: int = LEAST_IDENTIFIERS, accounts: int = LEAST_ACCOUNTS) -> DataFrame:
    """The largest part of ``links`` where each account has that many identifiers, and each identifier that many accounts."""
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    before, left = None, links.count()
    while left != before:
        links = _with_enough(_with_enough(links, "user_id", identifiers), "identifier", accounts).select("user_id", "identifier").checkpoint()
        before, left = left, links.count()
    return links


def coordinated_account_groups(links: DataFrame) -> DataFrame:
    """Per account of the core: its group, the group's accounts, identifiers and links, and their density.

    Identifiers of more than MOST_ACCOUNTS accounts are shared infrastructure and are left out first.
    """
    core = core_links(_with_enough(links, "identifier", 1, MOST_ACCOUNTS))
    groups = rings.connected_components(core.withColumnRenamed("identifier", "device_id")).withColumnRenamed("component", "group_id").checkpoint()
    # Two plain counts instead of distinct ones: an identifier lies in one group, as an account does.
    placed = core.join(groups, "user_id")
    links_of = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("links"))
    identifiers = placed.groupBy("identifier").agg(F.first("group_id").alias("group_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("group_identifiers"))
    accounts = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_accounts"))
    sizes = accounts.join(identifiers, "group_id").join(links_of, "group_id")
    density = F.col("links") / (F.col("group_accounts") + F.col("group_identifiers"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_accounts", "group_identifiers", "links", density.alias("density"))
