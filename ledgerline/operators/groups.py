"""Groups of customers who are connected through shared cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """links: columns a and b (whole numbers), in any direction, repeated or not. Returns each
    linked node once, with group_id, the smallest node that it reaches.

    Every node hands the group it knows of to its neighbours, and follows that group's own
    group. Both steps are repeated until nothing changes; groups at least halve their depth
    each time. A round is written to the shared checkpoint folder, so a lost executor costs one
    round at most."""
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    known = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("group_id")).checkpoint()
    while True:
        of_neighbours = both.join(known, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "group_id")
        lowest = known.union(of_neighbours).groupBy("node").agg(F.min("group_id").alias("group_id"))
        # The group that a node's group has found counts for the node and for its old group.
        old = known.select("node", F.col("group_id").alias("old_id"))
        passed_on = lowest.join(old, "node").select(F.col("old_id").alias("node"), "group_id")
        lower = lowest.union(passed_on).groupBy("node").agg(F.min("group_id").alias("group_id")).checkpoint()
        above = lower.select(F.col("node").alias("group_id"), F.col("group_id").alias("above_id"))
        found = lower.join(above, "group_id", "left").select("node", F.coalesce("above_id", "group_id").alias("group_id")).checkpoint()
        if found.join(known, ["node", "group_id"], "left_anti").isEmpty():
            return found
        known = found


def linked_customer_groups(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers who hold a card that another one holds too, directly or over others: SSN,
    group_id (the smallest SSN of the group), group_size and shared_cards (its cards with two
    holders or more). A customer holds the card on file and every card used in a transaction.

    A card links each of its holders to the first one only, so a card of very many holders
    makes as many links, not all their pairs."""
    on_file = customers.select("SSN", "CREDIT_CARD_NO")
    used = tx.select(F.col("CUST_SSN").alias("SSN"), "CREDIT_CARD_NO")
    holders = on_file.union(used).where("SSN IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL").distinct()
    shared = holders.groupBy("CREDIT_CARD_NO").agg(F.min("SSN").alias("first_ssn"), F.max("SSN").alias("last_ssn")).where("first_ssn < last_ssn")
    shared = shared.select("CREDIT_CARD_NO", "first_ssn")
    links = holders.join(shared, "CREDIT_CARD_NO").select(F.col("SSN").alias("a"), F.col("first_ssn").alias("b"))
    members = smallest_reachable(links)
    cards = shared.join(members, F.col("first_ssn") == F.col("node")).groupBy("group_id").agg(F.count(F.lit(1)).alias("shared_cards"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes.join(cards, "group_id"), "group_id").select(F.col("node").alias("SSN"), "group_id", "group_size", "shared_cards")
