"""Chat turns with tool calls, linked, ordered, checked and written as canonical JSON, with DataFrame functions only.

A turn of role `assistant` may be a JSON object with `calls`: [{"id", "name", "arguments", "needs": [ids]}].
A turn of role `tool` is a JSON object with `id`, the call it answers, and `result`. All other turns are text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import settled

#: Kinds of JSON values that a tool's parameter may ask for, by the type that Spark gives them.
KINDS = {"string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "array": "ARRAY.*", "object": "OBJECT.*"}

CALL = "array<struct<id: string, name: string, arguments: variant, needs: array<string>>>"


def canonical(value: Column) -> Column:
    """JSON text with sorted keys and no white space."""
    return F.to_json(value)


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, id, at, level): the turn and depth from which every call that a call needs has been made.

    Each round settles the calls whose needs are all settled, so there are as many rounds as the longest
    chain of needs. Calls in a circle, or that need an unknown call, are never settled.
    """
    needs = calls.select("conv_id", "id", "turn", F.explode(F.array_distinct("needs")).alias("need"))
    free = calls.where(F.size("needs") == 0).select("conv_id", "id", F.col("turn").alias("at"), F.lit(0).alias("level"))
    done = new = settled(free)
    waiting = settled(needs.withColumns({"at": F.col("turn"), "level": F.lit(0), "met": F.lit(False)}))
    while not new.isEmpty():
        met = new.select("conv_id", F.col("id").alias("need"), F.col("at").alias("_at"), (F.col("level") + 1).alias("_level"))
        found = F.col("_level").isNotNull()
        waiting = settled(
            waiting.join(met, ["conv_id", "need"], "left").select(
                "conv_id", "need", "id", "turn", F.greatest("at", "_at").alias("at"), F.greatest("level", "_level").alias("level"), (F.col("met") | found).alias("met")
            )
        )
        ready = waiting.groupBy("conv_id", "id").agg(F.bool_and("met").alias("ready"), F.max("at").alias("at"), F.max("level").alias("level"))
        new = settled(ready.where("ready").drop("ready").join(done, ["conv_id", "id"], "left_anti"))
        done = done.union(new)
    return done


def linked_chats(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message: conv_id, place, role, json, problem.

    Reads conv_id, turn, role and text of `turns`, and of `tools` name, parameters (map of name to a kind of
    KINDS) and required (array of names); other columns do not matter. Messages of a conversation are ordered
    by `place`: a call follows all calls that it needs, and a result directly follows its call, whenever it
    came in. `json` is the message in canonical form. `problem` is null or the first that applies:

    * of a call: `no id`, `repeated id`, `unknown tool`, `missing argument`, `unknown argument`, `wrong kind`,
      `unmet need` (a circle or an unknown call), `no result`;
    * of a result: `no call`, `repeated result` (all but the first).

    Calls and results with one id are joined by its hash. A turn that is not such JSON is plain text; a null
    text counts as empty, a null turn as the first. Repeated rows count once.
    """
    said = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    said = said.withColumn("body", F.when(F.col("role").isin("assistant", "tool") & F.startswith(F.ltrim("text"), F.lit("{")), F.try_parse_json("text")))
    said = said.withColumn("calls", F.when(F.col("role") == "assistant", F.try_variant_get("body", "$.calls", CALL)))
    said = said.withColumn("answers", F.when(F.col("role") == "tool", F.try_variant_get("body", "$.id", "string")))
    place = lambda at, level, turn, index, kind, reply: F.struct(*(c.cast("long").alias(n) for n, c in (("at", at), ("level", level), ("turn", turn), ("index", index), ("kind", kind), ("reply", reply))))
    zero = F.lit(0)

    text = said.where("calls IS NULL AND answers IS NULL").select(
        "conv_id", place(F.col("turn"), zero, F.col("turn"), zero, zero, zero).alias("place"), "role",
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("json"), F.lit(None).cast("string").alias("problem"),
    )

    calls = said.where("calls IS NOT NULL").select("conv_id", "turn", F.posexplode("calls").alias("index", "call")).select("conv_id", "turn", "index", "call.*")
    calls = calls.withColumn("needs", F.filter(F.coalesce("needs", F.array().cast("array<string>")), lambda n: n.isNotNull()))
    results = said.where("answers IS NOT NULL").select("conv_id", F.col("turn").alias("reply"), F.col("answers").alias("id"), "body")
    first_call = calls.where("id IS NOT NULL").groupBy("conv_id", "id").agg(F.min_by(F.struct("turn", "index", "needs"), F.struct("turn", "index")).alias("first"))
    first_reply = results.groupBy("conv_id", "id").agg(F.min("reply").alias("first_reply"))
    levels = _levels(first_call.select("conv_id", "id", "first.turn", "first.needs"))
    known = first_call.join(levels, ["conv_id", "id"], "left").join(first_reply, ["conv_id", "id"], "left").select(
        "conv_id", "id", F.struct("first.turn", "first.index").alias("first"), F.coalesce("at", "first.turn").alias("at"), F.coalesce("level", zero).alias("level"),
        F.col("level").isNull().alias("unmet"), "first_reply",
    )

    given = F.from_json(F.to_json("arguments"), "map<string,variant>")
    schema = tools.where("name IS NOT NULL").groupBy("name").agg(F.any_value("parameters").alias("parameters"), F.any_value("required").alias("required"))
    kinds = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))
    fits = lambda name, value: F.coalesce(F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), F.element_at(kinds, F.element_at("parameters", name)), F.lit(")$"))), F.lit(False))
    names = F.coalesce(F.map_keys("given"), F.array().cast("array<string>"))
    checked = calls.join(known, ["conv_id", "id"], "left").join(schema, "name", "left").withColumn("given", given)
    problem = (
        F.when(F.col("id").isNull(), "no id")
        .when(F.struct("turn", "index") != F.col("first"), "repeated id")
        .when(F.col("parameters").isNull(), "unknown tool")
        .when(F.size(F.array_except(F.coalesce("required", F.array().cast("array<string>")), names)) > 0, "missing argument")
        .when(F.size(F.array_except(names, F.map_keys("parameters"))) > 0, "unknown argument")
        .when(F.exists(F.coalesce(F.map_entries("given"), F.array().cast("array<struct<key:string,value:variant>>")), lambda e: ~fits(e["key"], e["value"])), "wrong kind")
        .when(F.col("unmet"), "unmet need")
        .when(F.col("first_reply").isNull(), "no result")
    )
    at, level = F.coalesce("at", "turn"), F.coalesce("level", zero)
    made = checked.select(
        "conv_id", place(at, level, F.col("turn"), F.col("index"), F.lit(1), zero).alias("place"), F.lit("assistant").alias("role"),
        F.to_json(F.struct(F.coalesce(F.to_json("arguments"), F.lit("{}")).alias("arguments"), "id", "name", F.lit("assistant").alias("role")), {"ignoreNullFields": "false"}).alias("json"),
        problem.alias("problem"),
    )

    reply = results.join(known, ["conv_id", "id"], "left")
    own = F.coalesce("first.turn", "reply")
    answered = reply.select(
        "conv_id", place(F.coalesce("at", "reply"), level, own, F.coalesce("first.index", zero), F.lit(2), F.col("reply")).alias("place"), F.lit("tool").alias("role"),
        canonical(F.col("body")).alias("json"),
        F.when(F.col("first").isNull(), "no call").when(F.col("reply") != F.col("first_reply"), "repeated result").alias("problem"),
    )
    return text.union(made).union(answered)
