"""Jobs over whole tables: each applies one operator and returns compact results to compare and join by.

Tokenizer files are looked up in ``tokenizers``, a folder that defaults to the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import conversation_repair, identifiers, language, line_dedup, packing, pieces, prefix_trie, quality, search, sections, simhash, token_store, vectors
from keelson.llm.tokens import ByteTokens, WordTokens
from keelson.llm.turns import joined_digests
from keelson.session import ensure_checkpoint_dir, new_output_folder
from keelson.sources.tables import read_table

END_ID = 2


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document, how many of them other documents hold, and a hash of what stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    left = line_dedup.drop_repeated_lines(docs, count_cols=("n_lines", "n_dropped"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Personal identifiers of each document: counts by kind, and all places as ``kind:start:end``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = identifiers.with_identifiers(docs, identifiers.learn_patterns(docs), into="found")
    spans = found.select("doc_id", "found").withColumn("standard", F.filter("found", lambda s: s["standard"]))

    def counted(kind: str) -> Column:
        return F.size(F.filter("standard", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select("doc_id", *map(counted, identifiers.KINDS), F.sha2(listed("standard"), 256).alias("base_sha256"), listed("found").alias("spans"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies when all are packed into sequences of 1024 tokens."""
    tokens = ByteTokens(tokenizer_file("byte_bpe_50k.json", tokenizers))
    pieces = packing.token_pieces(read_table(spark, root, "documents"), tokens, END_ID)
    # Only lengths and checksums are moved, not the ids themselves. They are stored first, as finding
    # the ranges to number them by reads them once more.
    ensure_checkpoint_dir(spark)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return packing.pack(narrow, ["doc_id", "piece"])


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among its near copies."""
    groups = simhash.with_group_ids(simhash.simhash_groups(read_table(spark, root, "documents")))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document by its text alone; a fifth of the documents is never learned from."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def line_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of each document, encoded as a whole."""
    tokens = ByteTokens(tokenizer_file("byte_bpe_50k.json", tokenizers))
    return sections.count_lines(read_table(spark, root, "documents"), tokens)


def piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of each document's SentencePiece ids and of the text decoded from them."""
    model = pieces.PieceModel.load(tokenizer_file("piece_bpe_32k.model", tokenizers))
    docs = read_table(spark, root, "documents")
    coded = docs.select("doc_id", pieces.encoded_column(F.col("text"), model).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ranges(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Store the token ids of all documents, read them back, and tell where each document lies."""
    tokens = WordTokens(tokenizer_file("word_bpe_49k.json", tokenizers))
    folder = new_output_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), folder, tokens, END_ID)
    return token_store.with_starts(token_store.read_tokens(spark, folder))


def close_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For each embedding how many others of its label are nearly equal, and the group they form."""
    links = vectors.vector_links(read_table(spark, root, "embeddings"))
    return links.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_documents(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The ten best matches among all documents for each document whose id ``every`` divides, by its whole text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    queries = docs.where(F.col("doc_id") % every == 0).withColumnRenamed("doc_id", "query_id")
    return search.top_k(docs, queries)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the minimum and the rules learned from labels."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    # The texts are read once; rules are learned on and applied to the stored counts.
    counted = quality.with_statistics(docs).select("doc_id", "stats", quality.fails_minimum().alias("base_failed")).checkpoint()
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("quality") == 0).alias("unwanted"))
    labelled = counted.where("not base_failed").join(labels, "doc_id")
    rule = quality.first_rule(quality.learn_rules(labelled, quality.shares(), F.col("unwanted")), quality.shares())
    return counted.select("doc_id", "stats.*", "base_failed", (~F.col("base_failed") & rule.isNull()).alias("kept"), rule.alias("rule"))


def shared_prefixes(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """What conversations have in common from the start: a row per distinct sequence of first turns.

    ``forks`` lists conversations that begin with turns of another one (see ``prefix_trie``). The
    digest is that of the ids of all conversations that end there.
    """
    nodes, ends = prefix_trie.prefix_trie(turns, forks)
    digests = joined_digests(ends, prefix_trie.NODE, ["conv"], F.col("conv").cast("string"), ",", "ends_sha256")
    numbers = ["depth", "parent_conv as parent_conv_id", "n_convs", "n_children", "n_leaves", "saved as saved_tokens"]
    known = nodes.join(digests, prefix_trie.NODE, "left")
    return known.selectExpr("conv as conv_id", *numbers, "coalesce(ends_sha256, sha2('', 256)) as ends_sha256")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest changes that repair it, and a hash of the repaired text."""
    ensure_checkpoint_dir(turns.sparkSession)
    seen = conversation_repair.examined(turns).checkpoint()
    changes = conversation_repair.find_changes(seen)
    lines = conversation_repair.repaired(seen, changes)
    hashes = joined_digests(lines, ["conv"], ["place", "part"], F.concat_ws(":", "role", "text"), "\n", "repaired_sha256")
    letters = F.array_join(F.sort_array(F.collect_list(F.struct("stretch", "letters")))["letters"], "")
    audits = changes.groupBy("conv").agg(F.sum("cost").alias("cost"), letters.alias("audit"))
    found = conversation_repair.fault_counts(seen)
    for more in (audits, hashes):
        found = found.join(more.withColumnRenamed("conv", "c"), F.col("conv").eqNullSafe(F.col("c")), "left").drop("c")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.selectExpr("conv as conv_id", *numbers, "audit", "coalesce(repaired_sha256, sha2('', 256)) as repaired_sha256")
