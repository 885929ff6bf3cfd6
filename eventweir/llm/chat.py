"""Format conversations for fine-tuning and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one message, separated by a delimiter tag:

    <turn user>Hello<also/>Anyone there?</turn>
    <turn assistant>Yes &amp; no</turn>

In roles and texts, `&`, `<` and `>` are escaped as entities, so content can't be mistaken for a tag.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from eventweir.functions.literals import let, quoted
from eventweir.llm.frames import column, text_of
from eventweir.llm.spans import running
from eventweir.operators.relational import summarize

_OPEN, _ROLE_END, _ALSO, _CLOSE = map(quoted, ("<turn ", ">", "<also/>", "</turn>\n"))
_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_MAX_TURN_INDEX = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    segment_turns: int = 256,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render conversations. Returns `conv_id`, `segment`, `is_whole`, `open_role`, `formatted` and `loss_spans`.

    Each row covers `segment_turns` turn indices, so a typical conversation fits in one row, flagged
    `is_whole`, while a very long one is split across tasks. Concatenating its rows in `segment` order
    gives the same text regardless of the boundaries; `open_role` is set on rows that start mid-message.
    `loss_spans` locate the text of `trained_role`, as code point offsets into the row's own `formatted`.

    Null roles and texts are treated as empty, and null turn indices sort last. Turns with the same
    index, including duplicate rows, are all kept and ordered by role and text. A null id is treated
    like any other id. Other columns are ignored.
    """
    turn_index = coalesce(column(turn_col).cast("bigint"), lit(_MAX_TURN_INDEX)).alias(
        "turn"
    )
    role = text_of(role_col).alias("role")
    text = text_of(text_col).alias("text")
    projected = turns.select(column(id_col).alias("conv_id"), turn_index, role, text)
    # Wrap the join key in a struct so that null ids still match.
    keyed = projected.selectExpr(
        f"struct(conv_id, turn DIV {segment_turns} AS segment) AS key",
        "turn",
        "role",
        "text",
    )
    grouped = summarize(
        keyed, ["key"], "sort_array(collect_list(struct(turn, role, text))) AS turns"
    )
    messages = grouped.join(_segment_continuations(keyed), "key").withColumn(
        "messages", expr(_merge_adjacent("turns"))
    )

    prefix = f"IF(_nth > 0 OR (_place = 0 AND continues), {_ALSO}, {_OPEN} || {_escape('_message.role')} || {_ROLE_END})"
    suffix = f"IF(_nth < size(_message.texts) - 1 OR (_place = size(messages) - 1 AND is_continued), '', {_CLOSE})"
    rendered = f"""flatten(transform(messages, (_message, _place) -> transform(_message.texts, (_text, _nth) ->
        named_struct('lead', {prefix}, 'body', {_escape("_text")}, 'tail', {suffix},
                     'trained', _message.role = {quoted(trained_role)}))))"""
    end_offsets = running(
        "transform(parts, _part -> length(_part.lead) + length(_part.body) + length(_part.tail))"
    )
    spans = f"""zip_with(parts, {end_offsets}, (_part, _end) -> IF(_part.trained, named_struct(
        'start', _end - length(_part.tail) - length(_part.body), 'end', _end - length(_part.tail)), NULL))"""
    return messages.withColumn("parts", expr(rendered)).selectExpr(
        "key.*",
        "is_whole",
        "IF(continues, turns[0].role, NULL) AS open_role",
        "array_join(transform(parts, _part -> _part.lead || _part.body || _part.tail), '') AS formatted",
        f"filter({spans}, _span -> _span IS NOT NULL) AS loss_spans",
    )


def parse_conversations(segments: DataFrame) -> DataFrame:
    """Parse `format_conversations` output, adding each row's `turns` (role and text) and unescaped `loss_text`."""
    role_pattern = f"{_OPEN} || '([^>]*)' || {_ROLE_END}"
    texts = f"split(substr(_message, instr(_message, {_ROLE_END}) + 1), {_ALSO})"
    role = f"IF(startswith(_message, {_ALSO}), open_role, {_unescape(f'regexp_extract(_message, {role_pattern}, 1)')})"
    turns = let(
        "_role",
        role,
        f"transform({texts}, _text -> named_struct('role', _role, 'text', {_unescape('_text')}))",
    )
    loss_texts = "transform(loss_spans, _span -> substr(formatted, _span.start + 1, _span.end - _span.start))"
    new_columns = {
        "turns": f"flatten(transform(array_remove(split(formatted, {_CLOSE}), ''), _message -> {turns}))",
        "loss_text": _unescape(f"array_join({loss_texts}, '')"),
    }
    return segments.withColumns(
        {name: expr(value) for name, value in new_columns.items()}
    )


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for each, to reconcile with the source.

    `turns_sha256` hashes each turn's role and text, both newline-terminated, and `loss_sha256` hashes all
    text under the loss mask. A checksum needs its full input, so the text of multi-segment conversations
    is shuffled and concatenated. Single-segment conversations are hashed before the shuffle.
    """
    transcript = r"array_join(transform(turns, _turn -> _turn.role || '\n' || _turn.text || '\n'), '')"
    segment_stats = parse_conversations(segments).selectExpr(
        "conv_id",
        "is_whole",
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "length(formatted) AS formatted_chars",
        f"""struct(segment, IF(is_whole, sha2({transcript}, 256), {transcript}) AS turns,
            IF(is_whole, sha2(loss_text, 256), loss_text) AS loss) AS part""",
    )
    sums = (
        f"sum({name}) AS {name}"
        for name in ("n_turns", "loss_chars", "formatted_chars")
    )
    totals = summarize(
        segment_stats,
        ["conv_id", "is_whole"],
        *sums,
        "sort_array(collect_list(part)) AS parts",
    )

    def build_digest_sql(field: str) -> str:
        return f"IF(is_whole, parts[0].{field}, sha2(array_join(parts.{field}, ''), 256)) AS {field}_sha256"

    return totals.selectExpr(
        "conv_id",
        "n_turns",
        build_digest_sql("turns"),
        "loss_chars",
        build_digest_sql("loss"),
        "formatted_chars",
    )


def _segment_continuations(keyed: DataFrame) -> DataFrame:
    """Flag whether a message crosses the start or end of each segment, without reading the text column."""
    roles = (
        "min(struct(turn, role)).role AS opener",
        "max(struct(turn, role)).role AS closer",
    )
    boundary_roles = summarize(keyed, ["key"], *roles)
    window = "OVER (PARTITION BY key.conv_id ORDER BY key.segment)"
    return boundary_roles.selectExpr(
        "key",
        f"lag(closer) {window} <=> opener AS continues",
        f"lead(opener) {window} <=> closer AS is_continued",
        f"coalesce(lag(closer) {window}, lead(opener) {window}) IS NULL AS is_whole",
    )


def _merge_adjacent(turns: str) -> str:
    """Build SQL that merges consecutive same-role turns into (role, texts) messages. `turns` must be sorted."""
    message_starts = f"""aggregate(sequence(0, size({turns}) - 1), array(0), (_opens, _at) ->
        IF({turns}[_at].role = {turns}[element_at(_opens, -1)].role, _opens, _opens || array(_at)))"""
    messages = f"""transform(_opens, (_at, _nth) -> named_struct('role', {turns}[_at].role,
        'texts', slice({turns}, _at + 1, coalesce(get(_opens, _nth + 1), size({turns})) - _at).text))"""
    return let("_opens", message_starts, messages)


def _escape(text: str) -> str:
    return reduce(
        lambda acc, pair: f"replace({acc}, '{pair[0]}', '{pair[1]}')", _ENTITIES, text
    )


def _unescape(text: str) -> str:
    return reduce(
        lambda acc, pair: f"replace({acc}, '{pair[1]}', '{pair[0]}')",
        reversed(_ENTITIES),
        text,
    )
