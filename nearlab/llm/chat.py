"""Build training examples from multi-party conversations, rendered from each participant's perspective.

Every conversation is split by the same rule into windows that fit a token budget. A window is rendered once for each
participant who speaks in it, so every message contributes to the loss exactly once and every example has a loss span.

Texts are shuffled once, into sections of bounded size, and only then replicated per participant. Section boundaries
for very large conversations are computed from message sizes, without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from nearlab.llm.lookups import materialize_lookup
from nearlab.llm.tasks import WorkerCache, lengths_to_bounds, iter_chunks, chunk_slices
from nearlab.llm.tokenizer import Encoder, broadcast_encoder
from nearlab.operators.joins import never_broadcast, salted_join
from nearlab.operators.ordering import running_totals, range_partition_and_sort
from nearlab.sources.scratch import checkpoint

# ChatML message markers.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
WINDOW_TOKENS = 4096
SECTION_BYTES = 2 * 2**20

_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Approximate per-message overhead in a section, excluding the text and speaker.
_MESSAGE_BYTES = 32


def rotate_perspectives(
    turns: DataFrame,
    tokenizer_file: str,
    speaker_col: str = "role",
    max_tokens: int = WINDOW_TOKENS,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Render conversations (`conv_id`, `turn`, the `speaker_col` column, `text`) as ChatML windows of `max_tokens`.

    Messages are packed greedily in order, each counted at its longest rendering. The first `system` message is
    prepended to all later windows and counts toward their budgets. Messages are never split, so a window exceeds the
    budget only if a single message plus that system prompt does. Windows do not cross multiples of `section_bytes`
    within a conversation, which lets a very large conversation be processed by many tasks.

    Returns one row per window and participant who speaks in it, with `conv_id`, `perspective` (the participant),
    `section` and `window` (both zero-based), `n_messages`, `text` and `loss_spans`: the zero-based code point offsets
    (`start`, `end`) of that participant's messages, including end markers. The participant is rendered as the
    assistant, and all other speakers except `system` as named users.

    Identical rows are deduplicated. Null turns sort last, and ties are broken by speaker and the MD5 of the text. A
    null or empty speaker becomes `unknown`, and null text becomes empty. Markers inside texts and names are escaped
    with a space to prevent message injection. Rows with a null `conv_id`, windows with only system messages, and
    empty input produce no rows.
    """
    speaker = F.coalesce(
        F.nullif(F.col(speaker_col).cast("string"), F.lit("")), F.lit(UNKNOWN_SPEAKER)
    )
    message = F.struct(
        "turn", speaker.alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    )
    sections = _group_into_sections(
        turns.filter("conv_id IS NOT NULL").select("conv_id", message.alias("message")),
        section_bytes,
    )
    encoder = broadcast_encoder(
        turns.sparkSession, tokenizer_file, (MESSAGE_START, MESSAGE_END)
    )
    windows = F.transform(
        "windows", lambda window: F.transform(window, lambda i: F.col("messages")[i])
    )

    rendered = F.col("rendered")
    return (
        sections.withColumn(
            "windows", _assign_windows(F.col("messages"), encoder, max_tokens)
        )
        .select("conv_id", "section", F.posexplode(windows).alias("window", "messages"))
        .withColumn(
            "perspective", F.explode(F.array_distinct(F.col("messages.speaker")))
        )
        .filter(F.col("perspective") != SYSTEM)
        .withColumn("rendered", F.transform("messages", _render_message))
        .select(
            "conv_id",
            "perspective",
            "section",
            "window",
            F.size(rendered).alias("n_messages"),
            F.concat_ws(
                "",
                F.transform(
                    rendered, lambda msg: F.concat(msg.head, msg.body, F.lit("\n"))
                ),
            ).alias("text"),
            _loss_spans(rendered).alias("loss_spans"),
        )
    )


def tokenize_dialogues(dialogues: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `input_ids` and a per-token `loss_mask` to the output of `rotate_perspectives`.

    Markers missing from the vocabulary get the next unused ids. Segments inside and outside the loss spans are
    encoded separately, so no token crosses a span boundary. Existing `input_ids` and `loss_mask` columns are
    replaced, and all other columns are preserved.
    """
    encoder = broadcast_encoder(
        dialogues.sparkSession, tokenizer_file, (MESSAGE_START, MESSAGE_END)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(
            pa.RecordBatch.from_struct_array(wrapped["row"]) for wrapped in batches
        ):
            segments_by_row = list(
                map(
                    _split_at_spans,
                    batch["text"].to_pylist(),
                    batch["loss_spans"].to_pylist(),
                )
            )
            encoded = encoder.get().encode(
                pa.array(
                    [segment for segments in segments_by_row for segment in segments]
                )
            )
            is_loss_segment = np.array(
                [
                    i % 2 == 1
                    for segments in segments_by_row
                    for i in range(len(segments))
                ]
            )
            bounds = encoded.id_bounds[
                lengths_to_bounds([len(segments) for segments in segments_by_row])
            ].astype(np.int32)
            ids = pa.ListArray.from_arrays(bounds, encoded.ids.view(np.int32))
            mask = pa.ListArray.from_arrays(
                bounds, is_loss_segment.repeat(np.diff(encoded.id_bounds))
            )
            yield batch.append_column("input_ids", ids).append_column("loss_mask", mask)

    input_df = dialogues.drop("input_ids", "loss_mask")
    schema = StructType(list(input_df.schema)).add(
        "input_ids", ArrayType(IntegerType())
    )
    # Wrap the input columns in a struct, because mapInArrow parses a dot in a column name as field access.
    rows = input_df.select(F.struct("*").alias("row"))
    return rows.mapInArrow(encode, schema.add("loss_mask", ArrayType(BooleanType())))


def _group_into_sections(messages: DataFrame, section_bytes: int) -> DataFrame:
    """Group `messages` by `conv_id` and starting `section`, prepending the first system message to later sections."""
    size = (
        F.octet_length("message.text").cast("long")
        + F.octet_length("message.speaker")
        + _MESSAGE_BYTES
    )
    sized = messages.withColumn("size", size)
    # Unlike ids, hashes have a fixed size. A collision treats a short conversation as long, with the same result.
    oversized = (
        sized.groupBy("conv_id")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > section_bytes)
    )
    hashes = materialize_lookup(oversized.select(F.xxhash64("conv_id").alias("hash")))
    is_long = F.xxhash64("conv_id") == F.col("hash")
    sectioned = messages.join(hashes, is_long, "left_anti").withColumn(
        "section", F.lit(0).cast("long")
    )
    if not hashes.isEmpty():
        sectioned = sectioned.unionByName(
            _assign_sections(sized.join(hashes, is_long, "left_semi"), section_bytes)
        )
    return sectioned.groupBy("conv_id", "section").agg(_collect_sorted_messages())


def _assign_sections(messages: DataFrame, section_bytes: int) -> DataFrame:
    """Assign a `section` to each distinct `message`, and replicate the first system message to all later sections."""
    key = ["conv_id", "place"]
    keyed = messages.withColumn("place", _place(F.col("message")))
    sorted_sizes = range_partition_and_sort(keyed.select(*key, "size").distinct(), key)
    section = F.floor((F.col("end") - F.col("size")) / section_bytes).alias("section")
    assignments = checkpoint(
        running_totals(sorted_sizes, ["conv_id"], {"end": F.col("size")}).select(
            *key, section
        )
    )

    first_prompt = F.min_by(
        F.struct(F.col("place").alias("prompt_place"), "message"), "place"
    ).alias("prompt")
    prompts = (
        keyed.filter(F.col("message.speaker") == SYSTEM)
        .groupBy("conv_id")
        .agg(first_prompt)
    )
    section_starts = assignments.groupBy("conv_id", "section").agg(
        F.min("place").alias("place")
    )
    section_prompts = salted_join(
        section_starts,
        prompts.select("conv_id", "prompt.*"),
        ["conv_id"],
        spread="section",
        how="inner",
    )
    sectioned = (
        keyed.dropDuplicates(key)
        .join(never_broadcast(assignments), key)
        .select("conv_id", "message", "section")
    )
    return sectioned.union(
        section_prompts.filter("prompt_place < place").select(sectioned.columns)
    )


def _assign_windows(
    messages: Column, encoder: WorkerCache[Encoder], max_tokens: int
) -> Column:
    """Return the message indices for each window of a section."""

    def count_tokens(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                np.diff(encoder.get().encode(texts[chunk]).id_bounds)
                for chunk in chunk_slices(texts)
            ]
        )

    @F.arrow_udf("array<array<int>>")
    def fill_windows(headers: pa.Array, bodies: pa.Array) -> pa.Array:
        is_system = pc.equal(headers.flatten(), f"{MESSAGE_START}{SYSTEM}\n").to_numpy(
            False
        )
        context_costs = count_tokens(
            pc.binary_join_element_wise(headers.flatten(), bodies.flatten(), "")
        )
        assistant_costs = count_tokens(
            pa.array([f"{MESSAGE_START}assistant\n"])
        ) + count_tokens(bodies.flatten())
        costs, is_system = (
            np.maximum(context_costs, assistant_costs * ~is_system).tolist(),
            is_system.tolist(),
        )
        sections = (
            slice(*bounds)
            for bounds in pairwise(
                lengths_to_bounds(headers.value_lengths().to_numpy()).tolist()
            )
        )
        windows = [
            _greedy_windows(costs[section], is_system[section], max_tokens)
            for section in sections
        ]
        return pa.array(windows, pa.list_(pa.list_(pa.int32())))

    headers = F.transform(
        messages, lambda message: _render_header(message.speaker, F.lit(False))
    )
    return fill_windows(
        headers,
        F.transform(
            messages, lambda message: F.concat(_render_body(message.text), F.lit("\n"))
        ),
    )


def _greedy_windows(
    costs: list[int], is_system: list[bool], max_tokens: int
) -> list[list[int]]:
    windows, prompt, used_tokens = [], [], 0
    for i, cost in enumerate(costs):
        if not windows or (used_tokens + cost > max_tokens and windows[-1] != prompt):
            windows.append(list(prompt))
            used_tokens = sum(costs[prompt_index] for prompt_index in prompt)
        windows[-1].append(i)
        used_tokens += cost
        if is_system[i] and not prompt:
            prompt = [i]
    return windows


def _place(message: Column) -> Column:
    """Build a compact sort key that identifies a message within its conversation, even under an MD5 collision."""
    return F.struct(
        message.turn.isNull().alias("is_late"),
        message.turn.alias("turn"),
        message.speaker.alias("speaker"),
        F.md5(message.text).alias("digest"),
        F.xxhash64(message.text).alias("second_digest"),
    )


def _collect_sorted_messages() -> Column:
    distinct_messages = F.array_distinct(F.collect_list("message"))
    keyed = F.transform(
        distinct_messages,
        lambda msg: F.struct(_place(msg).alias("place"), msg.alias("message")),
    )
    return F.sort_array(keyed)["message"].alias("messages")


def _render_message(message: Column) -> Column:
    is_assistant = message.speaker == F.col("perspective")
    header = _render_header(message.speaker, is_assistant)
    body = _render_body(message.text)
    return F.struct(
        header.alias("head"), body.alias("body"), is_assistant.alias("is_own")
    )


def _render_header(speaker: Column, is_assistant: Column) -> Column:
    named_user = F.concat(
        F.lit("user name="), F.regexp_replace(_strip_markers(speaker), r"\s+", "_")
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(named_user)
    )
    return F.concat(F.lit(MESSAGE_START), role, F.lit("\n"))


def _render_body(text: Column) -> Column:
    return F.concat(_strip_markers(text), F.lit(MESSAGE_END))


def _strip_markers(text: Column) -> Column:
    for marker in (MESSAGE_START, MESSAGE_END):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _loss_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.place + F.char_length(message.head)
        end = start + F.char_length(message.body)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.is_own, with_span).otherwise(acc.spans)
        return F.struct((end + 1).alias("place"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("place"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(rendered, initial, accumulate_spans).spans


def _split_at_spans(text: str, spans: list[dict[str, int]]) -> list[str]:
    """Split the text at span boundaries, so that the odd-indexed segments are the spans."""
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(bounds)]
