"""Removal of lines that repeat across a corpus, also those that differ in a few characters.

All steps are DataFrame expressions: lines are cut into one segment more than edits are allowed, so a
similar pair agrees in a segment; the pairs found so are checked with a bit-parallel edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scorewise.llm.components import checkpointed

#: A table of up to so many narrow rows is sent to every task; a longer one is joined by a shuffle.
SENT_ROWS = 500_000
#: Letters whose numbers in two lines are compared before the lines themselves.
COUNTED = "adehilnorstu"


def segment_bounds(length: Column, segment: int, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the nearly equal segments of a line; longer ones are last."""
    short = F.floor(length / segments).cast("int")
    longer = segments - length % segments  # the number of segments of the short length
    start = segment * short + F.greatest(F.lit(segment) - longer, F.lit(0))
    return start.cast("int"), (short + F.when(F.lit(segment) >= longer, 1).otherwise(0)).cast("int")


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """Keys under which a line is found, then those under which it looks for others that are no longer.

    A key is the hash of a length, a segment's number and its text. A line that is shorter by gap
    characters has one of its segments unchanged in this one, and the place can only be shifted by the
    edits before and after it. The first edits + 1 keys are the line's own segments.
    """
    own, probes = [], []
    for gap in range(edits + 1):
        other = length - gap
        for i in range(edits + 1):
            start, size = segment_bounds(other, i, edits + 1)
            low, high = max(-i, gap - (edits - i)), min(i, gap + (edits - i))
            for shift in range(low, high + 1):
                key = F.xxhash64(other, F.lit(i), F.substring(line, start + shift + 1, size))
                (own if gap == 0 and shift == 0 else probes).append(key)
    return F.array(*own, *probes)


def letter_counts(line: Column) -> Column:
    """The numbers of the COUNTED letters in a line, modulo 32, with five bits for each."""
    count = lambda letter: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
    return sum((F.shiftleft(count(letter).cast("long") % 32, 5 * i) for i, letter in enumerate(COUNTED)), F.lit(0).cast("long"))


def letters_apart(a: Column, b: Column) -> Column:
    """By how much two letter_counts() differ at least, summed over the letters. An edit makes it at most 2."""
    bits = lambda counts, i: F.shiftright(counts, 5 * i).bitwiseAND(F.lit(31))
    apart = [F.abs(bits(a, i) - bits(b, i)) for i in range(len(COUNTED))]
    return sum((F.least(x, 32 - x) for x in apart), F.lit(0))


def named(value: Column, use) -> Column:
    """use(value), where value is computed once however often use refers to it, also from inner lambdas."""
    return F.transform(F.array(value), use)[0]


def without_common_start(pair: Column) -> Column:
    """A struct of texts a and b without the characters that both begin with, each in reversed order."""
    a, b = pair["a"], pair["b"]

    def longer(chars, step):  # halves the range in which the first difference may be
        more = chars + step
        same = (more <= F.least(F.length(a), F.length(b))) & (F.substring(a, F.lit(1), more) == F.substring(b, F.lit(1), more))
        return F.when(same, more).otherwise(chars)

    common = F.aggregate(F.array(*(F.lit(1 << k) for k in range(29, -1, -1))), F.lit(0), longer)
    return named(common, lambda n: F.struct(*(F.reverse(F.substring(x, n + 1, F.length(x))).alias(k) for k, x in (("a", a), ("b", b)))))


def edits_within(a: Column, b: Column, most: int) -> Column:
    """Whether a becomes b by at most so many insertions, deletions and substitutions of characters.

    A column of the distance matrix is kept as two bit vectors of differences between neighbours, of
    which only a band of 2 * most + 1 diagonals is compared; each character of b takes one step. What
    both begin and end with is left out before.
    """
    top = 40  # the band's highest bit; bits stay below the sign, so sums can't overflow
    mask = (1 << top + 1) - 1
    flip = lambda x: x.bitwiseXOR(F.lit(mask))

    def take(chars, state, i):
        a_chars, n = chars["a"], chars["n"]
        vp, vn, char, match = state["vp"], state["vn"], F.get(chars["b"], i), state["vn"]
        for j in range(2 * most + 1):  # get() gives null before the start of a and after its end
            match = match.bitwiseOR(F.when(F.get(a_chars, i + (most - j)) == char, F.lit(1 << top - j)).otherwise(F.lit(0).cast("long")))
        diagonal = (match.bitwiseAND(vp) + vp).bitwiseAND(F.lit(mask)).bitwiseXOR(vp).bitwiseOR(match)

        def turn(d):
            hp, hn, next_d = vn.bitwiseOR(flip(d.bitwiseOR(vp))), d.bitwiseAND(vp), F.shiftright(d, 1)
            # The highest diagonal is followed to the last row of a, then that row to its end.
            over = i - (n - most)
            bit = F.greatest(F.lit(top - 1) - over, F.lit(0))
            more = F.when(over < 0, 1 - F.getbit(d, F.lit(top)).cast("int")).otherwise(F.getbit(hp, bit).cast("int") - F.getbit(hn, bit).cast("int"))
            return F.struct(hn.bitwiseOR(flip(next_d.bitwiseOR(hp))).alias("vp"), next_d.bitwiseAND(hp).alias("vn"),
                            (state["distance"] + more).alias("distance"))

        # Beyond this distance the rest can't bring it back, so that texts with many differences cost little.
        return F.when(state["distance"] > chars["hopeless"], state).otherwise(named(diagonal, turn))


    def distance(pair):
        chars = F.struct(F.split(pair["a"], "").alias("a"), F.split(pair["b"], "").alias("b"), F.length(pair["a"]).alias("n"),
                         (F.length(pair["b"]) - F.length(pair["a"]) + 2 * most).alias("hopeless"))
        start = F.struct(F.lit(mask ^ ((1 << top - most) - 1)).alias("vp"), F.lit(0).cast("long").alias("vn"), F.least(F.lit(most), F.length(pair["a"])).alias("distance"))
        return named(chars, lambda chars: F.aggregate(F.sequence(F.lit(0), F.size(chars["b"]) - 1), start,
                                                      lambda state, i: take(chars, state, i), lambda state: state["distance"]))

    def shared(pair):
        # The first characters differ and the last ones do, which takes an edit at each end. At most most - 2 are left for
        # what is between, so one of most - 1 parts of that is unchanged.
        between = F.greatest(F.length(pair["a"]) - 2, F.lit(0))
        parts = (segment_bounds(between, i, most - 1) for i in range(most - 1))
        return reduce(Column.__or__, (F.contains(pair["b"], F.substring(pair["a"], start + 2, size)) for start, size in parts), F.lit(most < 2))

    def close(pair):
        n, m = F.length(pair["a"]), F.length(pair["b"])
        return (F.when(F.abs(n - m) > most, False).when(F.greatest(n, m) <= most, True).when(F.least(n, m) == 0, False)
                .when(~shared(pair), False).otherwise(distance(pair) <= most))

    texts = F.struct(a.alias("a"), b.alias("b"))
    return named(named(named(texts, without_common_start), without_common_start), close)


def _sent_if_short(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.limit(SENT_ROWS + 1).count() <= SENT_ROWS else table


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   edits: int = 2, least_chars: int = 40) -> DataFrame:
    """(id, positions): the places (from 0) of the lines of each document that repeat an earlier line.

    Lines are cut at line feeds and compared without spaces, tabs and carriage returns at their ends. A line repeats
    another if the two differ by at most edits characters inserted, deleted or replaced, and the other's first
    occurrence is earlier by id and place. Lines of fewer than least_chars characters only repeat equal ones, as a few
    edits make another line of them; empty lines repeat none. Documents without repeated lines, null texts and null ids have no row.
    """
    lines = (documents.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.posexplode(F.split(F.col(text_column).cast("string"), "\n")).alias("pos", "line"))
             .withColumn("line", F.btrim("line", F.lit(" \t\r"))).withColumn("chars", F.length("line")).where("chars > 0")
             .withColumn("mark", F.xxhash64("line")))
    long = F.col("chars") >= least_chars
    distinct = checkpointed(lines.groupBy("mark").agg(
        F.min(F.struct("id", "pos")).alias("first"), F.count("*").alias("n"),
        F.any_value(F.when(long, segment_keys(F.col("line"), F.col("chars"), edits))).alias("keys")))

    # Short lines have no keys and so no row here. Up to here each line meets only the smallest and largest mark of a key.
    entries = distinct.select("mark", F.posexplode("keys").alias("slot", "key"))
    own, probes = entries.where(F.col("slot") <= edits).drop("slot"), entries.where(F.col("slot") > edits).drop("slot")
    held = own.groupBy("key").agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
    probing = checkpointed(probes.join(held, "key").where("low != mark or high != mark").select("key", "mark"))
    asked = probing.select("key").union(held.where("low != high").select("key")).distinct()
    holding = checkpointed(own.join(asked, "key"))

    seen = probing.union(holding.select("key", "mark"))
    wanted = checkpointed(distinct.join(seen.select("mark").distinct(), "mark").select("mark", "first", "first.id", "first.pos"))
    texts = checkpointed(lines.join(_sent_if_short(wanted), ["mark", "id", "pos"]).dropDuplicates(["mark"])
                         .select("mark", "first", "line", letter_counts(F.col("line")).alias("letters")))
    x, y = (rows.join(texts, "mark").select("key", F.struct("mark", "letters", "first", "line").alias(name)) for rows, name in ((holding, "x"), (seen, "y")))
    # Lines that share a segment mostly differ in whole words elsewhere; their letters tell, before the texts are compared. Both
    # belong to the join, so that a group of lines with a common part gives rows only for lines that are similar.
    near = (F.col("x.mark") != F.col("y.mark")) & (letters_apart(F.col("x.letters"), F.col("y.letters")) <= 2 * edits) & edits_within(F.col("x.line"), F.col("y.line"), edits)
    later = x.join(y, (x["key"] == y["key"]) & near).select(F.when(F.col("x.first") < F.col("y.first"), F.col("y.mark")).otherwise(F.col("x.mark")).alias("mark")).distinct()

    repeated = checkpointed(distinct.join(later.withColumn("near", F.lit(True)), "mark", "left").where("n > 1 or near")
                            .select("mark", F.when(F.col("near").isNull(), F.col("first")).alias("kept")))
    return (lines.select("mark", "id", "pos").join(_sent_if_short(repeated), "mark")
            .where(F.col("kept").isNull() | (F.struct("id", "pos") != F.col("kept")))
            .groupBy("id").agg(F.collect_set("pos").alias("positions")).withColumnRenamed("id", id_column))


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           edits: int = 2, least_chars: int = 40) -> DataFrame:
    """documents without the lines that repeated_lines() names; all rows, columns and other lines stay.

    A text all of whose lines repeat earlier ones becomes empty.
    """
    repeated = checkpointed(repeated_lines(documents, id_column, text_column, edits, least_chars))
    there = repeated.select(F.col(id_column).alias("__id"), F.col("positions").alias("__positions"))
    lines = F.split(F.col(text_column), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__positions")
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return (documents.join(_sent_if_short(there), F.col(id_column) == F.col("__id"), "left")
            .withColumn(text_column, F.when(F.col("__positions").isNull(), F.col(text_column)).otherwise(text))
            .select(*documents.columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat earlier ones up to two characters."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text")
