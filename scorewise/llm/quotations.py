"""Conversations from messages that quote each other, such as mails with lines that start with '>'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from scorewise.llm.components import checkpointed

MARKS = r"^(?:[ \t]?>)+"
ATTRIBUTION = r"^\s*(On\b.*|\S.*)\bwrote:\s*$"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _level(line: Column) -> Column:
    return F.length(F.translate(F.regexp_extract(line, MARKS, 0), " \t", ""))


def _lines(text: str) -> Column:
    """The lines of a text without those that introduce a quote: they end in "wrote:", and a deeper level follows.

    An empty line may stand between the two.
    """
    def introduces(lines, line, i):
        after = F.when(F.trim(F.get(lines, i + 1)) == "", F.get(lines, i + 2)).otherwise(F.get(lines, i + 1))
        return line.rlike(ATTRIBUTION) & F.coalesce(_level(after) > _level(line), F.lit(False))

    # The array of one item gives the lines a name, so that a text is split once.
    return F.transform(F.array(F.split(text, "\n")), lambda lines: F.filter(lines, lambda line, i: ~introduces(lines, line, i)))[0]


def passages(messages: DataFrame) -> DataFrame:
    """(scope, id, sent, level, mark, chars): every line and paragraph of messages by its depth of quotation.

    level is the number of '>' before a line. A paragraph is a run of lines of one level between empty
    ones; its mark is a hash of its text in lower case with single spaces, so a quote may break lines
    elsewhere than the original.
    """
    lines = messages.select("scope", "id", "sent", F.posexplode(_lines("text")).alias("pos", "line"))
    lines = lines.select("scope", "id", "sent", "pos", _level(F.col("line")).alias("level"),
                         _normal(F.regexp_replace("line", MARKS, "")).alias("line"))
    message = Window.partitionBy("scope", "id").orderBy("pos")
    begins = (F.col("line") == "") | (F.col("level") != F.lag("level", 1, -1).over(message))
    lines = lines.withColumn("begins", begins.cast("int")).withColumn("paragraph", F.sum("begins").over(message)).where("line != ''")
    paragraphs = (lines.groupBy("scope", "id", "sent", "level", "paragraph").agg(F.sort_array(F.collect_list(F.struct("pos", "line"))).alias("lines"))
                  .select("scope", "id", "sent", "level", F.array_join("lines.line", " ").alias("line")))
    return (lines.select("scope", "id", "sent", "level", "line").union(paragraphs)
            .select("scope", "id", "sent", "level", F.xxhash64("line").alias("mark"), F.length("line").alias("chars")).distinct())


def linked_conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text",
                         sent_column: str = "sent", scope_column: str = "mailbox") -> DataFrame:
    """(scope, id, thread, depth, sent, parent, n_quotes, text): messages in the order of replies, without quotes.

    A quoted passage belongs to the earliest message of the same scope that has it as its own text. A
    message replies to the one that it quotes at the lowest level, with the most characters, and latest.
    thread is the first message that replies lead to and depth the number of steps to it; sorted by
    thread, depth and sent the rows are conversations. n_quotes counts the quoted passages found in
    earlier messages. text lacks quotes and the lines that introduce them.

    Rows with a null id or scope are left out and rows with equal ones are one message, the first by time
    and text. Null texts are empty; a message without a time counts as the first.
    """
    messages = (messages.select(F.col(scope_column).alias("scope"), F.col(id_column).alias("id"), F.col(sent_column).alias("sent"),
                                F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
                .where("scope is not null and id is not null").groupBy("scope", "id").agg(F.min(F.struct("sent", "text")).alias("m")).select("scope", "id", "m.*"))
    found = checkpointed(passages(messages))
    when = lambda sent, id: F.struct(F.col(sent).alias("sent"), F.col(id).alias("id"))
    originals = found.where("level = 0").groupBy("scope", "mark").agg(F.min(when("sent", "id")).alias("original"))
    links = found.where("level > 0").join(originals, ["scope", "mark"]).where(F.col("original") < when("sent", "id"))
    parents = (links.groupBy("scope", "id", "original").agg(F.min("level").alias("level"), F.sum("chars").alias("chars"), F.count("*").alias("n"))
               .groupBy("scope", "id").agg(F.max_by("original.id", F.struct(-F.col("level"), "chars", "original")).alias("parent"), F.sum("n").alias("n_quotes")))

    # Each message points to its parent; pointers are doubled until all reach the first message.
    steps = checkpointed(messages.select("scope", "id").join(parents, ["scope", "id"], "left").select(
        "scope", "id", F.coalesce("parent", "id").alias("thread"), F.col("parent").isNotNull().cast("long").alias("depth"), "parent", F.coalesce("n_quotes", F.lit(0)).alias("n_quotes")))
    open_steps = steps.where("parent is not null").count()
    while open_steps:
        above = steps.where("depth > 0").select("scope", F.col("id").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        steps = checkpointed(steps.join(above, ["scope", "thread"], "left").select(
            "scope", "id", F.coalesce("next", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "parent", "n_quotes",
            F.col("next").isNotNull().alias("moved")))
        open_steps = steps.where("moved").count()
        steps = steps.drop("moved")
    own = F.filter(_lines("text"), lambda line: ~line.rlike(MARKS))
    return (messages.join(steps, ["scope", "id"])
            .select(F.col("scope").alias(scope_column), F.col("id").alias(id_column), "thread", "depth", F.col("sent").alias(sent_column), "parent", "n_quotes",
                    F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias(text_column)))
