"""Render conversations as training text with a loss mask, using a compiled chat template.

The template is parsed and constant-folded on the driver, so errors are reported before any task starts. Each task
compiles the AST into Python closures once and streams the sorted turns of its conversations through them.

The template language is a small subset of Jinja::

    {{ expression }}    {# comment #}    {%- a minus sign strips whitespace on that side -%}
    {% for message in messages %} ... {% endfor %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} text that the model is trained on {% endgeneration %}

Expressions support strings, integers, ``true``, ``false``, the caller's constants, ``message.role`` and ``.content``,
``loop.index0``, ``.length``, ``.first`` and ``.last``, the ``OPERATORS``, ``not``, parentheses, and the filters in
``FILTERS``. Templates are sandboxed by design: nothing is evaluated as Python, object attributes are inaccessible, and
the only loop makes a single pass over the messages, so rendering always terminates and needs only one turn in memory.
"""

import ast
import hashlib
import operator
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, chain, groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerstar.operators.publishing import stored

TURN_TEMPLATE = r"""
{%- for message in messages -%}
    {{ '### ' ~ message.role | escape('###', '</turn>', ':\n') ~ ':\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape('###', '</turn>') }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape('###', '</turn>') }}
    {%- endif -%}
    {{ '</turn>' ~ '\n' }}
{%- endfor -%}
"""
TURN_PATTERN = re.compile(r"### (.*?):\n(.*?)</turn>\n", re.DOTALL)

PART_CHARS = 1 << 20
BLOCK_TURNS = 4096
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
        "whole": pa.bool_(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
    }
)

# A compiled template yields either a (text, is in the loss mask) tuple or the index of the next turn.
Fragment = tuple[str, bool] | int


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as training text with turn delimiters, plus the spans written by the assistant."""
    return format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), TURN_TEMPLATE
    )


def format_conversations(
    turns_df: DataFrame,
    template: str = TURN_TEMPLATE,
    constants: Mapping[str, str | int] | None = None,
    part_chars: int = PART_CHARS,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns ``conv_id``, ``first_turn``, ``text``, ``loss_spans`` (the code point ranges produced by ``generation``
    blocks) and ``whole``. A typical conversation yields one row with ``whole`` true and ``first_turn`` 0, regardless
    of its turn numbering. A conversation with more than ``block_turns`` rows is split across tasks in blocks of about
    that size, and any text is split at the next turn boundary once it reaches ``part_chars``. Concatenating the parts
    in ``first_turn`` order gives exactly the text that a single task would have rendered.

    Turns are ordered by ``turn`` with nulls last, and ties are broken by role and then text. A null role or text is
    treated as empty. Duplicate rows are all rendered, and rows with a null ``conv_id`` form one conversation. Extra
    columns are ignored, and empty input produces empty output.
    """
    tree = fold_constants(parse_template(template, constants or {}))
    messages_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / block_turns).alias("span"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("content"),
    )
    # For long conversations, merge turn-number spans into blocks by cumulative row count. All other rows use block 0.
    conv_window = Window.partitionBy("conv_id")
    span_size = F.col("count")
    block_id = F.floor(
        (
            F.sum(span_size).over(conv_window.orderBy(F.asc_nulls_last("span")))
            - span_size
        )
        / block_turns
    )
    spans_df = (
        messages_df.groupBy("conv_id", "span")
        .count()
        .withColumns({"block": block_id, "length": F.sum(span_size).over(conv_window)})
    )
    block_lookup_df = spans_df.where(
        (F.col("length") > block_turns) & (F.col("block") > 0)
    )
    block_lookup_df = stored(
        block_lookup_df.select(F.struct("conv_id", "span").alias("place"), "block")
    )
    messages_df = messages_df.join(
        block_lookup_df, F.struct("conv_id", "span") == F.col("place"), "left"
    )
    messages_df = messages_df.drop("place", "span").fillna({"block": 0})

    # Each block gets a header row with its position in the conversation. The windows process only one row per block.
    cumulative_turns = F.sum("count").over(conv_window.orderBy("block"))
    headers_df = (
        messages_df.groupBy("conv_id", "block")
        .count()
        .withColumns(
            {"end": cumulative_turns, "length": F.sum("count").over(conv_window)}
        )
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render_template = compile_statement(tree)
        rows = (row for batch in batches for row in batch.to_pylist())
        buffered_rows, buffered_chars = [], 0
        for header in rows:
            turn_indices, total_turns = (
                range(header["end"] - header["count"], header["end"]),
                header["length"],
            )
            block_messages = (
                row
                | {
                    "index0": index,
                    "length": total_turns,
                    "first": index == 0,
                    "last": index == total_turns - 1,
                }
                for index, row in zip(turn_indices, rows)
            )
            fragments = render_template({"messages": block_messages})
            for part in _assemble_parts(
                fragments, turn_indices, total_turns, part_chars
            ):
                buffered_rows.append(
                    dict(zip(FORMATTED_SCHEMA.names, (header["conv_id"], *part)))
                )
                buffered_chars += len(buffered_rows[-1]["text"]) + 1
                if buffered_chars >= PART_CHARS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, FORMATTED_SCHEMA)
                    buffered_rows, buffered_chars = [], 0
            # Drain any remaining rows, since a template without a loop does not consume its block.
            deque(block_messages, maxlen=0)
        yield pa.RecordBatch.from_pylist(buffered_rows, FORMATTED_SCHEMA)

    return (
        messages_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id",
            "block",
            F.isnull("count"),
            F.asc_nulls_last("turn"),
            "role",
            "content",
        )
        .drop("block", "turn")
        .mapInArrow(render_batches, from_arrow_schema(FORMATTED_SCHEMA))
    )


def _assemble_parts(
    fragments: Iterator[Fragment],
    turn_indices: range,
    total_turns: int,
    part_chars: int,
) -> Iterator[tuple[int, str, list[tuple[int, int]], bool]]:
    """Concatenate the fragments for ``turn_indices`` into ``(first_turn, text, loss_spans, whole)`` parts.

    Template output before the loop is emitted only for the first block, and output after it only for the last.
    """
    first_turn = 0
    texts = []
    loss_spans = []
    num_chars = 0
    has_next_block = False
    for fragment in fragments:
        if isinstance(fragment, tuple):
            text, generated = fragment
            if generated and text:
                start = (
                    loss_spans.pop()[0]
                    if loss_spans and sum(loss_spans[-1]) == num_chars
                    else num_chars
                )
                loss_spans.append((start, num_chars + len(text) - start))
            texts.append(text)
            num_chars += len(text)
        elif fragment == turn_indices.stop < total_turns:
            has_next_block = True
            break
        elif fragment == turn_indices.start > 0:
            first_turn = fragment
            texts = []
            loss_spans = []
            num_chars = 0
        elif fragment in turn_indices[1:] and num_chars >= part_chars:
            yield first_turn, "".join(texts), loss_spans, False
            first_turn = fragment
            texts = []
            loss_spans = []
            num_chars = 0
    if first_turn in turn_indices:
        yield first_turn, "".join(
            texts
        ), loss_spans, first_turn == 0 and not has_next_block


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse and hash conversations rendered with ``TURN_TEMPLATE`` to verify no turn was altered, split or injected.

    Returns per conversation ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text under the loss mask; and ``formatted_chars``. Unsplit
    conversations are hashed map-side, so their text is not shuffled. Hashing is order-dependent, so all parts of a
    split conversation are streamed through a single task.
    """
    combined_schema = pa.unify_schemas([FORMATTED_SCHEMA, DIGEST_SCHEMA])

    def compute_digest(parts: Iterable[dict]) -> dict:
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            totals["conv_id"] = part["conv_id"]
            totals["formatted_chars"] += len(part["text"])
            for role, text in TURN_PATTERN.findall(part["text"]):
                turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                totals["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = unescape(
                    part["text"][span["start"] : span["start"] + span["length"]]
                )
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
        return totals | {
            "turns_sha256": turns_hash.digest(),
            "loss_sha256": loss_hash.digest(),
        }

    def hash_unsplit_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                compute_digest([row]) if row["whole"] else row
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, combined_schema)

    def hash_split_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, lambda row: (row["conv_id"], row["text"] is None))
        digests = (
            next(parts) if is_hashed else compute_digest(parts)
            for (_, is_hashed), parts in conversations
        )
        for digest_batch in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(digest_batch, DIGEST_SCHEMA)

    return (
        formatted_df.select(*FORMATTED_SCHEMA.names)
        .mapInArrow(hash_unsplit_conversations, from_arrow_schema(combined_schema))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(hash_split_conversations, from_arrow_schema(DIGEST_SCHEMA))
        .withColumns(
            {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def escape(text: str, *control_strings: str) -> str:
    """Double each backslash, then escape each control string by inserting a backslash after its first character."""
    text = text.replace("\\", "\\\\")
    for control in control_strings:
        if control in text:
            text = re.sub(
                f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})", r"\\", text
            )
    return text


def unescape(text: str) -> str:
    """Reverse ``escape``, regardless of which control strings were used."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class AstNode(NamedTuple):
    """A node in the template's abstract syntax tree.

    Expression kinds are ``constant``, ``variable`` and ``call`` (of the function in ``value``). Statement kinds are
    ``block`` (a sequence of statements), ``output`` (one expression), ``if`` (a condition and two blocks), and ``for``
    and ``generation`` (one block each).
    """

    kind: str
    value: Any = None
    children: tuple = ()


# Binary operators, from lowest to highest precedence.
OPERATORS = [
    {"or": lambda left, right: left or right},
    {"and": lambda left, right: left and right},
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda substring, text: str(substring) in str(text),
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: f"{left}{right}"},
    {"%": lambda left, right: operator.index(left) % operator.index(right)},
]
COMPARISON_LEVEL = 2
FILTERS = {
    "escape": escape,
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
}

STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
TOKEN_PATTERN = re.compile(rf"{STRING_PATTERN}|\w+|[=!<>]=|\S")
TAG_PATTERN = re.compile(
    r"\{(?:(?P<kind>[{%])|#)(?P<strip_before>-?)"
    rf"(?(kind)(?P<code>(?:{STRING_PATTERN}|[^'\"])*?)|(?s:.*?))"
    r"(?P<strip_after>-?)(?(kind)(?P<close>[}%])|#)\}"
)


def parse_template(template: str, constants: Mapping[str, str | int]) -> AstNode:
    """Parse a template into an AST and resolve its names. Undefined names raise instead of rendering as empty."""
    if not all(isinstance(value, str | int) for value in constants.values()):
        raise TemplateError("constants must be strings, whole numbers or booleans")

    segments = deque()
    position = 0
    strip_leading = False
    for tag in [*TAG_PATTERN.finditer(template), None]:
        text = template[position : tag and tag.start()]
        if (
            re.search(r"\{[{%#]", text)
            or tag
            and (tag["kind"] == "%") != (tag["close"] == "%")
        ):
            raise TemplateError(f"a tag after character {position} is not closed")
        text = text.lstrip() if strip_leading else text
        segments.append(
            ("text", text.rstrip() if tag and tag["strip_before"] else text)
        )
        if tag:
            position = tag.end()
            strip_leading = bool(tag["strip_after"])
            if tag["kind"]:
                segments.append(
                    (tag["kind"], deque([*TOKEN_PATTERN.findall(tag["code"]), ""]))
                )
    if sum(kind == "%" and tokens[0] == "for" for kind, tokens in segments) > 1:
        raise TemplateError("a template can pass over the messages only once")

    def parse_block(scope: dict, *end_tags: str) -> tuple[AstNode, deque]:
        """Parse statements until one of ``end_tags`` is reached, and return the block and that tag's tokens."""
        statements = []
        while segments:
            kind, tokens = segments.popleft()
            if kind == "text":
                statements.append(
                    AstNode("output", children=(AstNode("constant", tokens),))
                )
            elif kind == "{":
                statements.append(
                    AstNode("output", children=(_parse_expression(tokens, scope),))
                )
            elif tokens[0] in end_tags:
                if tokens[0] != "elif" and len(tokens) > 2:
                    raise TemplateError(f"nothing can follow {tokens[0]!r}")
                return AstNode("block", children=tuple(statements)), tokens
            else:
                statements.append(parse_statement(tokens, scope))
        if end_tags:
            raise TemplateError(f"{end_tags[-1]!r} is missing")
        return AstNode("block", children=tuple(statements)), deque()

    def parse_statement(tokens: deque, scope: dict) -> AstNode:
        match list(tokens):
            case ["if", *_]:
                return parse_if(tokens, scope)
            case ["generation", ""]:
                return AstNode(
                    "generation", children=(parse_block(scope, "endgeneration")[0],)
                )
            case ["for", name, "in", "messages", ""]:
                fields = {
                    f"{name}.{field}": AstNode("variable", field)
                    for field in ("role", "content")
                }
                fields |= {
                    f"loop.{field}": AstNode("variable", field)
                    for field in ("index0", "length", "first", "last")
                }
                return AstNode(
                    "for", children=(parse_block(scope | fields, "endfor")[0],)
                )
        raise TemplateError(f"{' '.join(tokens).strip()!r} is not a statement")

    def parse_if(tokens: deque, scope: dict) -> AstNode:
        tokens.popleft()
        condition = _parse_expression(tokens, scope)
        body, end_tokens = parse_block(scope, "elif", "else", "endif")
        if end_tokens[0] == "elif":
            return AstNode(
                "if", children=(condition, body, parse_if(end_tokens, scope))
            )
        return AstNode(
            "if",
            children=(
                condition,
                body,
                (
                    parse_block(scope, "endif")[0]
                    if end_tokens[0] == "else"
                    else AstNode("block")
                ),
            ),
        )

    all_constants = {"true": True, "false": False, **constants}
    return parse_block(
        {name: AstNode("constant", value) for name, value in all_constants.items()}
    )[0]


def _parse_expression(tokens: deque, scope: Mapping[str, AstNode]) -> AstNode:
    """Parse all ``tokens`` as one expression by recursive descent. The last token must be an empty-string sentinel."""

    def accept(token: str) -> bool:
        return tokens[0] == token and bool(tokens.popleft())

    def expect(token: str | None = None) -> str:
        if not tokens[0] or token not in (None, tokens[0]):
            raise TemplateError(
                f"expected {token or 'more'} but found {tokens[0] or 'the end of the tag'}"
            )
        return tokens.popleft()

    def parse_binary(precedence: int = 0) -> AstNode:
        if precedence == len(OPERATORS):
            return parse_filters()
        if precedence == COMPARISON_LEVEL and accept("not"):
            return AstNode("call", operator.not_, (parse_binary(precedence),))
        node = parse_binary(precedence + 1)
        while tokens[0] in OPERATORS[precedence]:
            node = AstNode(
                "call",
                OPERATORS[precedence][expect()],
                (node, parse_binary(precedence + 1)),
            )
        return node

    def parse_filters() -> AstNode:
        node = parse_atom()
        while accept("|"):
            name, arguments = expect(), []
            if name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            if accept("("):
                while not arguments or accept(","):
                    arguments.append(fold_constants(parse_binary()))
                expect(")")
            if name == "escape" and not all(
                kind == "constant" and re.fullmatch(r"[^\\]{2,}", str(value))
                for kind, value, _ in arguments
            ):
                raise TemplateError(
                    "a control string must be a constant of two or more characters, none a backslash"
                )
            node = AstNode("call", FILTERS[name], (node, *arguments))
        return node

    def parse_atom() -> AstNode:
        token = expect()
        if token == "(":
            node = parse_binary()
            expect(")")
            return node
        if re.fullmatch(rf"{STRING_PATTERN}|0|[1-9][0-9]*", token):
            return AstNode("constant", ast.literal_eval(token))
        if accept("."):
            token += f".{expect()}"
        elif accept("["):
            token += f".{expect()[1:-1]}"
            expect("]")
        if token not in scope:
            raise TemplateError(f"{token!r} is not defined")
        return scope[token]

    tree = parse_binary()
    if tokens[0]:
        raise TemplateError(f"unexpected {tokens[0]!r}")
    return tree


def fold_constants(node: AstNode) -> AstNode:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent constant outputs."""
    children = [fold_constants(child) for child in node.children]
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        try:
            return AstNode("constant", node.value(*(child.value for child in children)))
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(str(error)) from error
    if node.kind == "if" and children[0].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind == "block":
        statements = chain.from_iterable(
            child.children if child.kind == "block" else [child] for child in children
        )
        groups = groupby(
            statements,
            lambda child: child.kind == "output"
            and child.children[0].kind == "constant",
        )
        children = []
        for is_constant, group in groups:
            if not is_constant:
                children += group
            elif text := "".join(str(output.children[0].value) for output in group):
                children.append(
                    AstNode("output", children=(AstNode("constant", text),))
                )
    return node._replace(children=tuple(children))


def compile_statement(
    node: AstNode, generated: bool = False
) -> Callable[[dict], Iterator[Fragment]]:
    """Compile a statement into a closure that takes the template context and yields fragments."""
    compile_child = partial(
        compile_statement, generated=generated or node.kind == "generation"
    )
    if node.kind == "output":
        evaluate = _compile_expression(node.children[0])
        return lambda context: iter([(str(evaluate(context)), generated)])
    if node.kind == "if":
        condition, (body, else_body) = _compile_expression(node.children[0]), map(
            compile_child, node.children[1:]
        )
        return lambda context: (
            body(context) if condition(context) else else_body(context)
        )
    renderers = [compile_child(child) for child in node.children]
    if node.kind != "for":
        return lambda context: chain.from_iterable(
            render(context) for render in renderers
        )

    def render_loop(context: dict) -> Iterator[Fragment]:
        next_turn = 0
        for message in context["messages"]:
            yield message["index0"]
            yield from renderers[0](message)
            next_turn = message["index0"] + 1
        yield next_turn

    return render_loop


def _compile_expression(node: AstNode) -> Callable[[dict], str | int]:
    value = node.value
    arguments = [_compile_expression(child) for child in node.children]
    if node.kind == "constant":
        return lambda context: value
    if node.kind == "variable":
        return operator.itemgetter(value)
    return lambda context: value(*[argument(context) for argument in arguments])
