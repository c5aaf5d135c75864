"""Jobs on the graph of items: which item a name means, and which properties an item lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgframe.functions.text import numeric_id
from kgframe.operators import catalog as C
from kgframe.operators import statements as ST
from kgframe.operators.lookups import name_key


def item_links(entities: DataFrame, property_id: int | None = None) -> DataFrame:
    """Distinct ``(qid, target)``: the item has a statement, of that property if given, with the target item as value."""
    st = ST.typed_statements(C.numbered_items(entities)).where((F.col("target_kind") == "item") & F.col("target_id").isNotNull())
    if property_id is not None:
        st = st.where(F.col("property_id") == property_id)
    return st.select(numeric_id("entity_id", "Q").alias("qid"), F.col("target_id").alias("target")).distinct()


def request_entity_linking(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """The item that each asked name most likely means: of all items with that name or English alias
    the one that most other items link to, on a tie the one with the smallest id.

    Each distinct name is resolved once, however many requests ask for it. Returns one row per
    request of kind name or question: ``request_id, qid, links, candidates``."""
    asked = requests.where(F.col("kind").isin("name", "question")).select("request_id", name_key("subject").alias("key")).distinct()
    names = C.item_names(entities).select(name_key("name").alias("key"), F.col("num_id").alias("qid"))
    aliases = C.alias_occurrences(entities).select(name_key("alias").alias("key"), F.col("id").alias("qid"))
    candidates = names.union(aliases).join(asked.select("key").distinct(), "key", "left_semi").distinct()
    links = (item_links(entities).where("qid <> target").join(candidates.select(F.col("qid").alias("target")), "target", "left_semi")
             .groupBy(F.col("target").alias("qid")).agg(F.count(F.lit(1)).alias("links")))
    weighed = candidates.join(links, "qid", "left").withColumn("links", F.coalesce("links", F.lit(0)))
    best = F.max(F.struct("links", (-F.col("qid")).alias("minus_qid"))).alias("best")
    resolved = weighed.groupBy("key").agg(best, F.count(F.lit(1)).alias("candidates"))
    return (asked.join(resolved, "key", "left")
            .select("request_id", (-F.col("best.minus_qid")).alias("qid"), "best.links", F.coalesce("candidates", F.lit(0)).alias("candidates")))


def property_suggestions(entities: DataFrame, most: int = 10) -> DataFrame:
    """For each item the properties it lacks that are most common among the members of its classes.

    A property's score is its largest share of the members of one of the item's classes. Every class
    ranks its properties once (at most one entry a property); an item takes the first ``most`` that it
    lacks from each of its classes, which always hold the best ones over all classes. Returns
    ``qid, pos, property_id, score``."""
    items = C.numbered_items(entities)
    owned = (items.select(F.col("num_id").alias("qid"), F.explode(F.map_keys("claims")).alias("key"))
             .select("qid", numeric_id("key", "P").cast("int").alias("property_id")).where("property_id is not null").distinct())
    member = item_links(entities, 31).withColumnRenamed("target", "class")
    member = member.join(items.select(F.col("num_id").alias("class")), "class", "left_semi")
    of_item = member.join(owned.groupBy("qid").agg(F.collect_set("property_id").alias("owned")), "qid")
    sizes = member.groupBy("class").agg(F.count(F.lit(1)).alias("members"))
    uses = of_item.select("class", F.explode("owned").alias("property_id")).groupBy("class", "property_id").agg(F.count(F.lit(1)).alias("uses"))
    share = F.struct((-F.col("uses") / F.col("members")).alias("minus_share"), "property_id")
    ranked = uses.join(sizes, "class").groupBy("class").agg(F.sort_array(F.collect_list(share)).alias("ranked"))
    enough = F.slice("ranked", 1, F.size("owned") + most)  # holds the first ones that the item lacks, however many it has
    lacking = of_item.join(ranked, "class").select("qid", F.explode(F.slice(F.filter(enough, lambda r: ~F.array_contains("owned", r["property_id"])), 1, most)).alias("r"))
    scores = lacking.groupBy("qid", "r.property_id").agg((-F.min("r.minus_share")).alias("score"))
    pos = F.row_number().over(Window.partitionBy("qid").orderBy(F.col("score").desc(), "property_id"))
    return scores.select("qid", pos.alias("pos"), "property_id", "score").where(F.col("pos") <= most)
