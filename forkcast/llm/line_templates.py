"""Remove lines that recur across documents, even when dates, names or counts vary within them.

Lines are parsed as in a fixed-depth log-template tree (He et al., "Drain", 2017). Each line is
assigned to a leaf by its token count and leading tokens. Within a leaf, fields that vary among
similar lines become wildcards. Drain finds them by processing lines sequentially. This module counts
tokens per position instead, so templates are order-independent and a leaf can be very large.

Low-information lines, such as "The.", also recur by chance. Their templates count as recurring only
if they occur in significantly more texts than their word frequencies predict. A very long line does
not recur by chance, so an exact match in two texts is enough.

Only built-in SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exp,
    explode,
    expr,
    isnull,
    lit,
    lower,
    product,
    regexp_replace,
    size,
    split,
    substring_index,
    trim,
    when,
    xxhash64,
)

from forkcast.llm.chosen_path import SimilarityJoinSettings
from forkcast.llm.rows import document_key, unwrap_columns, wrap_columns
from forkcast.operators.joins import broadcast_if_small, lookup_join, salted_join
from forkcast.operators.literals import constant_array
from forkcast.operators.materialize import materialize, get_table_size

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_PUNCTUATION_AFTER_WORD = r"\p{P}(?<=[\p{L}\p{N}].)\p{P}*+"
_MAX_BLOOM_FILTER_LONGS = 2**15


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for parsing lines and detecting recurring templates.

    Tokens are separated by spaces and tabs. Any token containing a digit is masked as a wildcard.
    A line with only wildcards is compared verbatim, and blank lines are never counted.

    Attributes:
        leading_tokens: Number of leading tokens that, with the token count, determine the leaf.
        similarity_percent: Percentage of a line's tokens that must be constant to form a template.
        min_tokens: Lines with fewer tokens must pass a significance test to count as recurring.
        min_literals: Templates with fewer non-wildcard tokens must pass the same test.
        min_texts: Minimum number of distinct texts with a template. Exact duplicates count once.
        chance_factor: Multiplier on a line's expected count, as predicted by word frequencies.
        significance: Maximum p-value at which a template's text count is significant.
        passage_tokens: Longer lines are passages, which need only two distinct texts to recur.
    """

    leading_tokens: int = 3
    similarity_percent: int = 70
    min_tokens: int = 3
    min_literals: int = 2
    min_texts: int = 3
    chance_factor: float = 2.0
    significance: float = 0.001
    passage_tokens: int = 50


def find_recurring_templates(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``(template, n_texts, first_doc_id)`` for templates whose lines would be removed."""
    _, recurring = _parse_recurring_templates(documents, settings)
    return recurring.selectExpr(
        "template", "n_texts", "first.key.doc_id AS first_doc_id"
    )


def remove_template_lines(
    documents: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    keep_first: bool = True,
    near_copies: SimilarityJoinSettings | None = None,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``, and count them per row.

    With ``keep_first``, a template's first line in the text with the lowest ``doc_id`` is kept, so
    content shared by near duplicates is not lost entirely. Null ids sort last, and a text hash breaks
    ties. Identical texts, including duplicate rows, always get the same result. Other lines are kept
    byte for byte, and null texts stay null. All columns are kept, but ``n_removed_lines`` is replaced.

    Removing the passages two near duplicates share leaves a fragment of the later one, which
    near-duplicate detection would no longer match. If that step follows, pass its settings as
    ``near_copies``: a text's rows are then dropped if it would match the first text with its passage.
    """
    lines, recurring = _parse_recurring_templates(documents, settings)
    lines_to_remove = lookup_join(
        lines, recurring, ["template_id"], take=["first", "n_texts"]
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            "key.digest <> first.key.digest OR number <> first.number"
        )
    is_rare_passage = col("n_texts") < settings.min_texts
    edits = lines_to_remove.groupBy("key.digest").agg(
        collect_set("number").alias("removed"),
        collect_set(when(~is_rare_passage, col("number"))).alias("boilerplate"),
        collect_set(when(is_rare_passage, col("first.key.digest"))).alias("originals"),
    )
    if near_copies:
        edits = materialize(edits, as_table=True)
        edits = edits.join(
            _find_near_duplicates(documents, edits, near_copies), "digest", "left"
        )
    else:
        edits = edits.withColumn("is_copy", lit(False))

    wrapped = wrap_columns(documents, digest=document_key()["digest"])
    with_edits = lookup_join(
        wrapped, edits, ["digest"], "left", take=["removed", "is_copy"]
    )
    cleaned = with_edits.filter("is_copy IS NOT TRUE").selectExpr(
        "row",
        f"{_remove_lines_sql('row.text', 'removed')} AS text",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed_lines",
    )
    return unwrap_columns(cleaned, "text", "n_removed_lines")


def _find_near_duplicates(
    documents: DataFrame, edits: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return ``(digest, is_copy)``, flagging near duplicates of an original, ignoring boilerplate.

    A non-boilerplate passage occurs in two texts, so it produces one candidate pair.
    """
    pairs = edits.selectExpr("digest", "explode(originals) AS original").filter(
        "digest <> original"
    )
    candidates = pairs.selectExpr(
        "explode(array(digest, original)) AS digest"
    ).distinct()
    candidates = candidates.join(
        edits.select("digest", "boilerplate"), "digest", "left"
    )
    texts = documents.select(document_key()["digest"].alias("digest"), "text")
    candidate_texts = lookup_join(texts, candidates, ["digest"]).dropDuplicates(
        ["digest"]
    )

    words = (
        rf"array_remove(split({_remove_lines_sql('text', 'boilerplate')}, '\\s'), '')"
    )
    starts = f"sequence(0, greatest(size(words) - {settings.shingle_words}, 0))"
    window = ", ".join(f"get(words, i + {n})" for n in range(settings.shingle_words))
    shingles = _let_binding_sql(
        "words", words, f"transform({starts}, i -> xxhash64({window}))"
    )
    shingle_sets = candidate_texts.selectExpr(
        "digest", f"array_distinct({shingles}) AS own"
    )
    shingle_sets = materialize(shingle_sets, as_table=True)
    overlap = size(array_intersect("own", "other"))
    return (
        pairs.join(shingle_sets, "digest")
        .join(shingle_sets.toDF("original", "other"), "original")
        .select(
            "digest",
            overlap.alias("common"),
            (size("own") + size("other")).alias("total"),
        )
        .groupBy("digest")
        .agg(
            (expr("max(common / (total - common))") >= settings.threshold).alias(
                "is_copy"
            )
        )
    )


def _parse_templates(
    documents: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return lines as ``(key, number, n_tokens, template_id, is_passage)``, and a template lookup.

    A first pass counts the lines per leaf. Most lines are in singleton leaves and are skipped.
    A line with no inferred template is used verbatim as its own template, as is every passage.
    """
    lines = _extract_lines(documents, settings)
    is_passage = col("n_tokens") > settings.passage_tokens
    leaf_sizes = lines.groupBy("leaf", is_passage.alias("is_passage")).agg(
        F.count("*").alias("size")
    )
    frequent_leaf_lines = lookup_join(
        lines,
        leaf_sizes.filter(_min_support_sql("size", settings)),
        ["leaf"],
        take=["size"],
    )
    masked = _mask_numbers(col("line"))
    candidates = materialize(
        frequent_leaf_lines.withColumn("line_id", xxhash64(masked)), as_table=True
    )
    candidates = candidates.filter(col("line").rlike(r"(?U)\S"))
    variants = (
        candidates.filter(f"size >= {settings.min_texts}")
        .groupBy("leaf", "line_id", "n_tokens", masked.alias("line"))
        .agg(count_distinct("key.digest").alias("n_texts"))
    )
    templates = materialize(_infer_templates(materialize(variants), settings))
    joined = lookup_join(
        candidates, templates, ["line_id"], "left", take=["template_id"]
    )
    templated = joined.filter("template_id IS NOT NULL").withColumn(
        "is_passage", lit(False)
    )
    verbatim = joined.filter(isnull("template_id") | is_passage).withColumns(
        {"template_id": xxhash64("line"), "is_passage": is_passage}
    )
    return (
        templated.union(verbatim).select(
            "key", "number", "n_tokens", "template_id", "is_passage"
        ),
        templates.select("template_id", "template").union(
            verbatim.select("template_id", "line")
        ),
    )


def _extract_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Split documents into lines, normalize whitespace, and assign each line to a leaf."""
    needs_normalizing = r"contains(line, '  ') OR contains(line, '\t')"
    normalized = r"regexp_replace(line, '[ \t]+', ' ')"
    prefix = _mask_numbers(substring_index("line", " ", settings.leading_tokens))
    return (
        documents.select(document_key().alias("key"), "text")
        .selectExpr("key", r"posexplode(split(text, '\n')) AS (number, line)")
        .withColumn("line", expr(r"IF(endswith(line, '\r'), btrim(line, '\r'), line)"))
        .withColumn("line", trim(expr(f"IF({needs_normalizing}, {normalized}, line)")))
        .withColumn(
            "n_tokens",
            expr("octet_length(line) - octet_length(replace(line, ' ')) + 1"),
        )
        .withColumn("leaf", xxhash64("n_tokens", prefix))
    )


def _infer_templates(variants: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``(line_id, template, template_id)`` for the distinct lines that have a template.

    A token's support is the number of texts that have it at that position in the leaf. A line's
    cluster size is estimated from its top tokens by support, as many as ``similarity_percent``
    requires. A token with support below half the cluster size is a variable field.
    """
    tokens = variants.selectExpr(
        "*", "posexplode(split(line, ' ')) AS (position, token)"
    )
    tokens = tokens.drop("line").withColumn(
        "field", xxhash64("leaf", "position", "token")
    )
    support = tokens.groupBy("field").agg(F.sum("n_texts").alias("support"))
    min_fixed = f"int(ceil(n_tokens * {settings.similarity_percent}L / 100))"
    cluster_size = f"element_at(sort_array(shared.support, false), {min_fixed})"
    fixed_tokens = _let_binding_sql(
        "cluster", cluster_size, "filter(shared, t -> 2 * t.support >= cluster)"
    )
    n_literals = f"size(filter(fixed, t -> t.token <> '{WILDCARD}'))"
    gap = "t.position - coalesce(get(fixed, i - 1).position, -1) - 1"
    words = f"transform(fixed, (t, i) -> concat(repeat('{WILDCARD} ', {gap}), t.token))"
    suffix = f"repeat(' {WILDCARD}', n_tokens - element_at(fixed, -1).position - 1)"
    template = f"IF({n_literals} > 0, array_join({words}, ' ') || {suffix}, NULL)"
    return (
        salted_join(
            tokens, support.filter(f"support >= {settings.min_texts}"), ["field"]
        )
        .groupBy("line_id", "n_tokens")
        .agg(expr("sort_array(collect_list((position, token, support))) AS shared"))
        .selectExpr(
            "line_id",
            f"IF(size(shared) >= {min_fixed}, {_let_binding_sql('fixed', fixed_tokens, template)}, NULL) AS template",
        )
        .filter("template IS NOT NULL")
        .withColumn("template_id", xxhash64("template"))
    )


def _parse_recurring_templates(
    documents: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return parsed lines and the recurring ``(template_id, template, n_tokens, n_texts, first)``."""
    lines, templates = _parse_templates(documents, settings)
    template_stats = lines.groupBy("template_id", "n_tokens").agg(
        count_distinct("key.digest").alias("n_texts"),
        expr("min((key, number)) AS first"),
        bool_or("is_passage").alias("is_passage"),
    )
    with_stats = lookup_join(
        templates,
        template_stats.filter(_min_support_sql("n_texts", settings)),
        ["template_id"],
    )
    frequent = materialize(with_stats.distinct(), as_table=True)
    n_literals = size(
        array_remove(split(_mask_numbers(col("template")), " "), WILDCARD)
    )
    is_low_information = (col("n_tokens") < settings.min_tokens) | (
        n_literals < settings.min_literals
    )
    templates_to_test = materialize(
        frequent.filter(is_low_information & ~col("is_passage"))
    )
    if not get_table_size(templates_to_test).rows:
        return lines, frequent
    spurious = _find_spurious_templates(documents, templates_to_test, settings)
    return lines, lookup_join(frequent, spurious, ["template_id"], "anti")


def _find_spurious_templates(
    documents: DataFrame, templates: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the ``template_id`` of templates whose text count is not statistically significant.

    Under the null model, each line of a template's length samples its words at their frequencies in
    body text, and any word matches a wildcard. The match count is then approximately Poisson, and
    a Chernoff bound limits the probability of reaching the observed count. Short lines are excluded
    from body text, so a frequent one cannot inflate its own expected count.
    """
    duplicates = (
        documents.groupBy(document_key()["digest"].alias("digest"))
        .count()
        .filter("count > 1")
    )
    lines = _extract_lines(documents, settings).withColumn("digest", col("key.digest"))
    lines = lookup_join(lines, duplicates, ["digest"], "left", take=["count AS copies"])
    literals = explode(array_remove(_words(col("template")), WILDCARD))
    template_words = templates.select(
        "template_id", "n_tokens", "n_texts", literals.alias("word")
    )
    vocabulary = materialize(template_words.select("word").distinct())

    length_counts, word_counts = _count_lengths_and_words(lines, vocabulary, settings)
    is_body_text = col("n_tokens") >= settings.min_tokens
    total_tokens = (
        length_counts.filter(is_body_text)
        .selectExpr("sum(n_tokens * n_lines)")
        .first()[0]
        or 1
    )
    word_counts = word_counts.join(broadcast_if_small(vocabulary), "word")
    probabilities = (
        lookup_join(template_words, word_counts, ["word"], "left")
        .groupBy("template_id", "n_tokens", "n_texts")
        .agg(product(coalesce("uses", lit(0)) / total_tokens).alias("probability"))
    )
    expected_ratio = settings.chance_factor * expr("n_lines * probability / n_texts")
    tail_bound = F.pow(expected_ratio * exp(1 - expected_ratio), "n_texts")
    is_spurious = (expected_ratio >= 1) | (tail_bound > settings.significance)
    return (
        lookup_join(probabilities, length_counts, ["n_tokens"])
        .filter(is_spurious)
        .select("template_id")
    )


def _count_lengths_and_words(
    lines: DataFrame, vocabulary: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Compute ``(n_tokens, n_lines)`` for all lines and ``(word, uses)`` for body text in one pass.

    Every occurrence of a ``vocabulary`` word is counted. Most other words are filtered out.
    """
    tokenized = lines.select("copies", _words(col("line")).alias("words"))
    tokenized = tokenized.withColumn("n_tokens", size("words"))
    body_words = f"posexplode_outer(IF(n_tokens >= {settings.min_tokens}, words, NULL)) AS (place, word)"
    occurrences = tokenized.selectExpr("copies", "n_tokens", body_words).selectExpr(
        "copies",
        "IF(place > 0, NULL, n_tokens) AS n_tokens",
        f"IF({_bloom_filter_sql(vocabulary)}, word, NULL) AS word",
    )
    occurrences = occurrences.filter("n_tokens IS NOT NULL OR word IS NOT NULL")
    counts = materialize(
        occurrences.groupBy("n_tokens", "word", "copies").count(), as_table=True
    )
    length_counts = materialize(
        _count_deduplicated(counts, "n_tokens", "n_lines"), as_table=True
    )
    return length_counts, _count_deduplicated(counts, "word", "uses")


def _bloom_filter_sql(words: DataFrame) -> str:
    """Build a SQL predicate matching each ``word`` in a materialized table, with few false positives.

    It is a Bloom filter that sets one bit per word. Its size is bounded regardless of the word count.
    """
    n_longs = min(get_table_size(words).rows + 1, _MAX_BLOOM_FILTER_LONGS)
    slot = f"pmod(hash(word), {n_longs})"
    bit = "int(xxhash64(word) & 63)"
    masks = dict(
        words.groupBy(expr(slot)).agg(expr(f"bit_or(shiftleft(1L, {bit}))")).collect()
    )
    return f"bit_get({constant_array([masks.get(n, 0) for n in range(n_longs)])}[{slot}], {bit}) = 1"


def _count_deduplicated(counts: DataFrame, column: str, name: str) -> DataFrame:
    """Sum ``count`` per value of ``column``, counting a text with several ``copies`` only once."""
    by_copies = (
        counts.dropna(subset=column).groupBy(column, "copies").agg(expr("sum(count) n"))
    )
    return by_copies.groupBy(column).agg(
        expr(f"sum(n div coalesce(copies, 1)) AS {name}")
    )


def _words(line: Column) -> Column:
    """Split a line into lowercase tokens, stripping punctuation that follows a letter or digit."""
    return split(regexp_replace(lower(line), _PUNCTUATION_AFTER_WORD, ""), " ")


def _min_support_sql(count: str, settings: TemplateSettings) -> str:
    return f"{count} >= {settings.min_texts} OR (is_passage AND {count} > 1)"


def _remove_lines_sql(text: str, line_numbers: str) -> str:
    """Build SQL that removes ``line_numbers`` from ``text``. A null array removes nothing."""
    retained = f"array_except(sequence(0, size(lines) - 1), {line_numbers})"
    retained_lines = _let_binding_sql(
        "lines", rf"split({text}, '\n')", f"transform({retained}, n -> lines[n])"
    )
    return rf"IF({line_numbers} IS NULL, {text}, array_join({retained_lines}, '\n'))"


def _mask_numbers(line: Column) -> Column:
    return regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once. Inlined into a lambda, it would run per element."""
    return f"transform(array({value}), {name} -> {body})[0]"
