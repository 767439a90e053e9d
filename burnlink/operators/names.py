"""Find locations by name: rare words that a plant and a location share are evidence for a mapping.

Every plant is compared with every location in blocks of bounded size. A task looks up a plant's words among those of its
locations and returns the best few per plant, so a word that most names contain costs no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from burnlink import config
from burnlink.functions.packed import BLOCK_ROWS, dealt, n_blocks
from burnlink.operators.skew import join_dimension


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text with each accented letter as one character."""
    return text.str.normalize("NFC")


def name_words(rows: DataFrame, key: str) -> DataFrame:
    """(side, id, word) for each distinct word, a run of letters and digits in lower case, of the names of a table."""
    words = F.regexp_extract_all(F.lower(composed("name")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return rows.where("name is not null").select(F.lit(key).alias("side"), F.col(key).alias("id"), F.explode(F.array_distinct(words)).alias("word"))


def closest_names(plants: pd.DataFrame, locations: pd.DataFrame, k: int) -> pd.DataFrame:
    """The `k` locations whose words have most weight in common with each plant's; equal scores go to the smaller id."""
    found = []
    if len(plants) and len(locations):
        locations = locations.sort_values("id")
        ids, total = locations["id"].to_numpy(), np.array([np.sum(w) for w in locations["weights"]])
        held = pd.Series(np.repeat(np.arange(len(ids)), locations["words"].str.len()), np.concatenate(locations["words"].to_numpy()))
        having = {word: rows.to_numpy() for word, rows in held.groupby(level=0)}
        for plant, words, weights in zip(plants["id"], plants["words"], plants["weights"]):
            shared = np.zeros(len(ids))
            for word, weight in zip(words, weights):
                if word in having:
                    shared[having[word]] += weight
            some = np.flatnonzero(shared)
            score = shared[some] / (np.sum(weights) + total[some] - shared[some])
            rounded = np.round(score, config.THRESHOLD_DECIMALS)
            found += [(plant, ids[some[i]], score[i], rounded[i]) for i in np.argsort(-rounded, kind="stable")[:k]]
    return pd.DataFrame(found, columns=["plant_id", "location_id", "score", "rounded"])


def name_matches(plants: DataFrame, locations: DataFrame, location_plants: DataFrame, k: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The `k` locations with the names most like each plant's, ranked from 1.

    A word that n of all N names contain weighs ln(N / n). The score is the weight of the words that both names contain, as a share of
    the weight of all their words. Case, punctuation, order and repeats don't matter. Rows without a name are left out.
    """
    words = name_words(plants, "plant_id").unionByName(name_words(locations, "location_id"))
    n_names = sum(rows.where("name is not null").count() for rows in (plants, locations))
    weights = words.groupBy("word").agg(F.log(F.lit(n_names) / F.count(F.lit(1))).alias("weight"))
    weighed = F.sort_array(F.collect_list(F.struct("word", "weight")))
    names = join_dimension(words, weights, "word").groupBy("side", "id").agg(weighed.alias("words"))
    names = names.select("side", "id", F.col("words.word").alias("words"), F.col("words.weight").alias("weights"))
    blocks = {"plant_id": n_blocks(plants, "plant_id", block_rows), "location_id": n_blocks(locations, "location_id", block_rows)}
    left = dealt(names.where("side = 'plant_id'"), "id", "p", "l", blocks["plant_id"], blocks["location_id"]).groupBy("p", "l")
    right = dealt(names.where("side = 'location_id'"), "id", "l", "p", blocks["location_id"], blocks["plant_id"]).groupBy("p", "l")
    closest = lambda plants, locations: closest_names(plants, locations, k)
    found = left.cogroup(right).applyInPandas(closest, "plant_id long, location_id long, score double, rounded double")
    order = Window.partitionBy("plant_id").orderBy(F.desc("rounded"), "location_id")
    best = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    mapped = location_plants.select("plant_id", "location_id").distinct().withColumn("mapped", F.lit(True))
    return (
        best.join(plants.select("plant_id", "plant_code"), "plant_id")
        .join(mapped, ["plant_id", "location_id"], "left")
        .select("plant_id", "rank", "plant_code", "location_id", "score", F.coalesce("mapped", F.lit(False)).alias("mapped"))
    )
