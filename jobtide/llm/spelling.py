"""Groups spelling variants: words one edit apart, each led to the far more frequent one it stands for.

The words form a trie, stored as a table of edges.  A word walks down the
trie as a state (word, position, node, edits).  At each level all states are
joined with the edges of their nodes: a state moves on along the word's next
letter, or spends its one edit on another letter.  States that reach the end
of a word with one edit spent are neighbours.

Most branches of a trie are near its root.  A word therefore walks only its
second half, from the node that its first half leads to; edits in the first
half are found in the same way on reversed words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tables import Steps

RUNS = r"[A-Za-zÀ-ÿ]"  # letters of a word
LONG = 64  # letters; longer words are compared by halves, so the number of levels has a bound
BACK = "<"  # marks the nodes of reversed words


def letter_runs(text: str | Column, min_letters: int) -> Column:
    """The words of a text that have ``min_letters`` letters or more, as an array; only A-Z are lower-cased."""
    found = F.regexp_extract_all(text, F.lit(f"{RUNS}{{{min_letters},}}"), F.lit(0))
    return F.transform(found, lambda run: F.when(
        run.rlike(r"[À-Þ]"), F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        .otherwise(F.lower(run)))


def _walks(words: DataFrame) -> DataFrame:
    """(word, n, start) of both directions; reversed words are marked and begin with the longer half."""
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    return (words.select(F.col("word"), "n", half.alias("start"))
            .union(words.select(F.concat(F.lit(BACK), F.reverse("word")), "n", size - half + 1)))


def _forward(name: str) -> Column:
    """A word of either direction as it is written."""
    return F.when(F.col(name).startswith(BACK), F.reverse(F.substring(name, 2, LONG))).otherwise(F.col(name)).alias(name)


def _trie(walks: DataFrame) -> DataFrame:
    """(parent, letter, node, onward, n, depth): an edge per node; ``n`` if the node is a word, ``onward`` its letters."""
    size = F.char_length("word")
    # its neighbours share this many letters at least, less one, before they may differ
    depths = F.sequence(F.greatest("start", F.lit(1)), size)
    nodes = (walks.select("word", "n", F.explode(depths).alias("depth"))
             .select(F.expr("substring(word, 1, depth)").alias("node"), "depth",
                     F.expr("substring(word, depth + 1, 1)").alias("next"), "n")
             .groupBy("node", "depth").agg(F.concat_ws("", F.collect_set("next")).alias("onward"),
                                           F.max(F.when(F.col("next") == "", F.col("n"))).alias("n")))
    return nodes.select(F.expr("substring(node, 1, depth - 1)").alias("parent"), F.expr("substring(node, depth, 1)").alias("letter"),
                        "node", "onward", F.col("n").alias("node_n"), "depth")


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one level further down that can still reach the end of a word."""
    head = F.expr("substring(word, position + 1, 1)")
    after = F.expr("substring(word, position + 2, 1)")

    def open_for(letter: Column) -> Column:  # the rest of the word begins with that letter, or is over
        return F.when(letter == "", F.col("node_n").isNotNull()).otherwise(F.contains("onward", letter))

    fits = F.col("letter") == head
    fresh = F.col("edits") == 0
    along = F.struct((F.col("position") + 1).alias("position"), F.col("edits").alias("edits"))
    other = F.struct((F.col("position") + 1).alias("position"), F.lit(1).alias("edits"))
    extra = F.struct(F.col("position").alias("position"), F.lit(1).alias("edits"))
    # a replacement is found from both words, so the smaller letter's is enough;
    # a letter that the word lacks may always stand behind equal ones
    replaced = fresh & (head != "") & (F.col("letter") > head) & open_for(after)
    added = fresh & ~fits & open_for(head)
    moves = (F.when(fits & (fresh | open_for(after)), F.array(along)).when(replaced & added, F.array(other, extra))
             .when(replaced, F.array(other)).when(added, F.array(extra)))
    return (states.join(edges, states["node"] == edges["parent"])
            .select("word", "n", edges["node"], "node_n", F.inline(moves)))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Neighbours of words too long to walk: one half of the shorter word is intact in the longer one."""
    size = F.char_length("word")

    def halves(length: Column, name: str) -> Column:
        half = F.floor(length / 2).cast("int")
        return F.inline(F.array(
            F.struct(length.alias("size"), F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("half")),
            F.struct(length.alias("size"), F.lit(1).alias("side"), F.right("word", length - half).alias("half"))))

    shorter = words.select("word", "n", halves(size, "half"))
    longer = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), halves(size, "half")).union(
        words.select("word", "n", halves(size - 1, "half")))
    return (shorter.join(longer, ["size", "side", "half"]).where("word <> near and levenshtein(word, near, 1) = 1")
            .select("word", "n", "near", "near_n"))


def neighbours(words: DataFrame, steps: Steps) -> DataFrame:
    """(word, n, near, near_n): every two of the distinct ``words`` (word, n) that are one edit apart, both ways.

    A pair may come more than once.
    """
    longest = F.char_length("word")
    walks = steps.save(_walks(words.where(longest <= LONG)), "spelling-walks")
    edges = steps.save(_trie(walks).repartition("depth", "parent"), "spelling-trie")
    least, deepest = walks.agg(F.min("start"), F.max(longest)).first()
    found = _long_neighbours(words.where(longest >= LONG))
    states = None
    for depth in range((least or 0) + 1, (deepest or 0) + 1):
        fresh = walks.where(F.col("start") == depth - 1).select(
            "word", "n", F.expr("substring(word, 1, start)").alias("node"), F.col("start").alias("position"), F.lit(0).alias("edits"))
        states = fresh if states is None else states.unionByName(fresh)
        level = steps.save(_step(states, edges.where(F.col("depth") == depth)), f"spelling-level-{depth}")
        ended = (F.col("edits") == 1) & (F.col("position") == F.char_length("word"))
        found = found.union(level.where(ended).select("word", "n", "node", "node_n"))
        states = level.where(~ended).select("word", "n", "node", "position", "edits")
    found = found.select(_forward("word"), "n", _forward("near"), "near_n")
    return found.union(found.select("near", "near_n", "word", "n"))


def spelling_variants(occurrences: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in ``occurrences`` (one row per use, column word).

    Words are kept from ``min_letters`` code points and ``min_count`` uses on.
    ``n_near`` counts the words one edit away.  ``form`` is the most frequent
    of them (of equals the smallest), if it is ``ratio`` times as frequent as
    the word; ``root`` is where following the forms ends.  Null words are
    ignored, repeated rows are further uses, an empty table gives an empty
    result, and other columns play no part.
    """
    steps = Steps(occurrences.sparkSession)
    words = steps.save(occurrences.where(F.char_length("word") >= min_letters).groupBy("word")
                       .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "spelling-words")
    near = (neighbours(words, steps).groupBy("word")
            .agg(F.count_distinct("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    found = steps.save(
        words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
        .withColumn("form", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("best.near")))
        .select("word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    reach = 1  # forms followed so far; each is ``ratio`` times as frequent as the one before
    while ratio ** (reach + 1) * min_count <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = steps.save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                           f"spelling-roots-{reach}")
        reach *= 2
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
