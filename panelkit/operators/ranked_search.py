"""Catalogue search that tolerates typing errors and other word forms.

Texts are compared by the runs of three characters in their words.  An inverted index leads from each run
to the catalogue values that hold it, so a request meets only values that share something with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.explore import SEARCH_FIELDS

#: Least share of a query's runs that a value must have.
LEAST_SCORE = 0.5


def text_triples(text: Column) -> Column:
    """The distinct runs of three characters in a text's words; each word has two spaces before and one after it."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), "ё", "е"), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.length(w) + 1), lambda i: F.substr(F.concat(F.lit("  "), w, F.lit(" ")), i, F.lit(3)))
    return F.array_distinct(F.flatten(F.transform(words, runs)))


def review_ranked_requests(requests: DataFrame) -> DataFrame:
    """Every request with the field it searches, its runs, and why it is rejected (null if it isn't)."""
    field = F.coalesce(F.col("field"), F.lit("indicator_name"))
    reviewed = requests.select("request_id", "query", "field", field.alias("search_field"), text_triples(F.col("query")).alias("triples"))
    reason = (
        F.when(~F.col("search_field").isin(*SEARCH_FIELDS), F.concat(F.lit("unknown field: "), F.col("search_field")))
        .when(F.col("query").isNull(), "no query").when(F.size("triples") == 0, "no word in the query")
    )
    return reviewed.withColumn("reason", reason)


def ranked_catalogue_search(catalogue: DataFrame, requests: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Answers to all accepted requests at once, best first: request_id, rank, the catalogue's columns and score.

    The score is the share of the query's runs that the field value has.  Ties go to the shorter value,
    then to the smaller indicator code.  Requests that ask the same are matched once.
    """
    accepted = review_ranked_requests(requests).where("reason is null").withColumn("runs", F.array_sort("triples"))
    asked = accepted.select("search_field", "runs").distinct().withColumn("wanted", F.size("runs"))
    fields = F.explode(F.array(*(F.struct(F.lit(f).alias("search_field"), text_triples(F.col(f)).alias("triples")) for f in SEARCH_FIELDS)))
    values = catalogue.select(*spec.CATALOGUE_COLUMNS, fields.alias("v")).where("v.triples is not null")
    index = values.select(*spec.CATALOGUE_COLUMNS, "v.search_field", F.size("v.triples").alias("held"), F.explode("v.triples").alias("run"))
    met = asked.select("*", F.explode("runs").alias("run")).join(index, ["search_field", "run"])
    scored = met.groupBy("search_field", "runs", "wanted", "held", *spec.CATALOGUE_COLUMNS).agg((F.count("*") / F.first("wanted")).alias("score")).where(F.col("score") >= least_score)
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), "held", F.col("indicator_code").asc_nulls_last())
    answers = accepted.select("request_id", "search_field", "runs").join(scored, ["search_field", "runs"])
    return answers.select("request_id", F.row_number().over(order).alias("rank"), *spec.CATALOGUE_COLUMNS, "score")
