"""Pseudonymize PII with realistic keyed surrogates, using only built-in DataFrame functions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.errors import DataQualityError
from tabcycle.llm.corpus import materialize_lookup, materialize, row_key
from tabcycle.llm.entities import (
    classify_mention,
    build_mention_pattern,
    extract_names,
    get_mention_role,
)
from tabcycle.llm.lookalikes import (
    normalize_mention,
    generate_surrogate,
    hmac_sha256,
    apply_mention_format,
)
from tabcycle.operators.relational import union_batches
from tabcycle.runtime import evaluate_once

# After this many consecutive collisions, an entity's format is widened by one step.
ATTEMPTS_PER_FORMAT = 4
MAX_ATTEMPTS = 64

_ENTITY_KEY_COLUMNS = ["kind", "identity"]


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its document's `key` and its ordinal position (`place`).

    Only the first mention of each document carries the document's `name_words`.
    """
    docs_with_names = evaluate_once(
        docs.select(row_key("text").alias("key"), "text"),
        "names",
        extract_names(F.col("text")),
    )
    name_words = F.array_distinct("names.word")
    matches = F.posexplode_outer(
        F.regexp_extract_all("text", build_mention_pattern(name_words), 0)
    ).alias("place", "mention")
    return (
        docs_with_names.select("key", "names", matches)
        .filter(F.isnotnull("mention"))
        .withColumn("name_words", F.when(F.col("place") == 0, name_words))
        .withColumn("role", get_mention_role(F.col("mention"), F.col("names")))
        .withColumn("kind", classify_mention(F.col("mention"), F.col("role")))
        .withColumn("identity", normalize_mention(F.col("mention"), F.col("kind")))
        .drop("names")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `identity`) pair. `entities` must also have a `role`.

    Each attempt generates a candidate for every pending entity. A candidate is rejected if it matches, ignoring
    case, a real entity, an assigned surrogate, or the candidate of an entity that sorts earlier. Entities with a
    rejected candidate are retried.
    """
    reserved = entities.select(F.lower("identity").alias("spelling"))
    pending = entities
    assigned_batches = []
    for attempt in count():
        seed = hmac_sha256(
            key, F.concat_ws(":", "kind", F.lit(str(attempt)), "identity")
        )
        widening = F.lit(attempt // ATTEMPTS_PER_FORMAT)
        surrogate = generate_surrogate(
            F.col("identity"), F.col("kind"), F.col("role"), F.col("seed"), widening
        )
        generated = evaluate_once(
            evaluate_once(pending, "seed", seed), "surrogate", surrogate
        )
        candidates = generated.select(
            F.lower("surrogate").alias("spelling"),
            F.struct(*_ENTITY_KEY_COLUMNS, "surrogate").alias("claim"),
        )
        accepted = materialize(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("spelling")
            .agg(
                F.min("claim").alias("claim"),
                F.every(F.isnotnull("claim")).alias("free"),
            )
            .filter("free")
            .select("claim.*", "spelling")
        )
        assigned_batches.append(accepted.drop("spelling"))
        reserved = reserved.unionByName(accepted.select("spelling"))
        pending = materialize(pending.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti"))
        if pending.isEmpty():
            return union_batches(assigned_batches)
        if attempt + 1 == MAX_ATTEMPTS:
            raise DataQualityError(
                f"No unused surrogate is left for {pending.count():,} entities."
            )


def _replace_mentions(text: Column, name_words: Column, replacements: Column) -> Column:
    fragments = F.split(text, build_mention_pattern(name_words))
    return F.array_join(
        F.zip_with(
            fragments,
            replacements,
            lambda fragment, replacement: F.concat_ws("", fragment, replacement),
        ),
        "",
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace names, addresses, secrets and phone, card, bank and social security numbers with surrogates.

    Addresses include email, IP and MAC addresses, and English, French, German or Spanish street addresses with a
    house number. Surrogates preserve the kind, script and format of the original, the gender of names, and the
    validity of check digits. The mapping is one-to-one across `docs`, and no surrogate equals a real entity.
    Surrogates are derived from `key`, so both the key and the query plans that contain it must be kept secret.
    The same key produces the same surrogates in another corpus, unless they collide there.

    A person is detected by a title or by a known given name before a surname. Every occurrence of the parts of
    that name in the same text is then replaced.

    All rows and columns are preserved, including duplicate rows and rows with a null id. `text` is rewritten,
    and `n_replaced` and the sorted detected `kinds` are added, overwriting any columns with those names. Null
    texts and texts without PII are unchanged. Empty input produces empty output.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    mentions = materialize(_extract_mentions(docs))
    entities = materialize(
        mentions.groupBy(*_ENTITY_KEY_COLUMNS).agg(F.min("role").alias("role"))
    )
    replacement = apply_mention_format(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    ).alias("replacement")
    edits = materialize_lookup(
        mentions.join(assign_surrogates(entities, key), _ENTITY_KEY_COLUMNS)
        .groupBy("key")
        .agg(
            F.flatten(F.collect_set("name_words")).alias("name_words"),
            F.sort_array(F.collect_set(F.struct("place", replacement)))[
                "replacement"
            ].alias("replacements"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )
    has_edits = edits["key"].isNotNull()
    replacements = edits["replacements"]
    result_columns = {
        "text": F.when(
            has_edits,
            _replace_mentions(docs["text"], edits["name_words"], replacements),
        ).otherwise(docs["text"]),
        "n_replaced": F.when(has_edits, F.size(replacements)).otherwise(0).cast("long"),
        "kinds": F.coalesce(edits["kinds"], F.array()),
    }
    columns = {name: docs[f"`{name}`"] for name in docs.columns} | result_columns
    joined = docs.join(edits, row_key("text") == edits["key"], "left")
    return joined.select(*[column.alias(name) for name, column in columns.items()])
