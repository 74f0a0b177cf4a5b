"""Formatting conversations for training, with built-in functions only.

A :class:`ChatTemplate` declares the markers, the roles that are trained on, and a finite-state
machine whose state is the role that spoke last. Turns stay one to a row until :func:`render`.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.rows import coalesce_text
from tickwarden.plans.series import Series


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    A conversation opens with one of ``first_roles``, goes on by ``transitions`` and is complete
    after one of ``last_roles``. The loss covers the texts of ``loss_roles``, and their end markers
    too with ``loss_on_end``. Within roles and texts, the escape character, the markers and any
    ``reserved`` strings are each written as the escape character and a digit.
    """

    turn_start: str = "<turn>"
    role_end: str = "<text>"
    turn_end: str = "</turn>"
    escape: str = "\\"
    reserved: tuple[str, ...] = ()
    first_roles: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_transitions
    )
    last_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self):
        escape, *controls = self._controls
        if len(escape) != 1 or escape in digits or len(controls) >= len(digits):
            raise ValueError(
                "need one escape character, not a digit, and at most nine controls"
            )
        if any(
            not control or escape in control or control[0] in digits
            for control in controls
        ):
            raise ValueError(
                "a control string is empty, starts with a digit or holds the escape"
            )
        for (i, one), (j, other) in product(enumerate(controls), repeat=2):
            overlap = any(one.endswith(other[:size]) for size in range(1, len(other)))
            if overlap or (i != j and other in one):
                raise ValueError(
                    f"{one!r} and {other!r} overlap, so a text could forge one"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.escape,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )

    def escaped(self, text: Column) -> Column:
        """The text with no control string left in it."""
        for digit, control in zip(digits, self._controls):
            text = F.replace(text, F.lit(control), F.lit(self.escape + digit))
        return text

    def unescaped(self, text: Column) -> Column:
        """The inverse of :meth:`escaped`, also for several escaped texts in a row."""
        for digit, control in reversed(list(zip(digits, self._controls))):
            text = F.replace(text, F.lit(self.escape + digit), F.lit(control))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Whether the machine moves on ``role`` from ``state``, which is null at the start."""
        allowed = F.when(state.isNull(), role.isin(*self.first_roles))
        for earlier, later in self.transitions.items():
            allowed = allowed.when(state == earlier, role.isin(*later))
        return allowed.otherwise(False)


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Run the machine over rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gives ``conv_id``, ``position`` (from zero), ``role``, ``segments`` (each a ``text``
    and a ``loss`` flag), ``in_order`` (no forbidden move so far) and ``accepting`` (it could end
    here). Turns out of order are flagged and still formatted. A long conversation spans tasks.

    Null roles and texts are empty. Null turns come last, ties go by role and then text, repeated
    rows all stay, and rows without a ``conv_id`` form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce_text("role"),
        coalesce_text(),
    )
    role = F.col("role")
    is_allowed = template.allows(F.col("state"), role)
    walked = (
        Series.of(rows, "conversation", "unnumbered", "turn", "role", "text")
        .with_previous("state", role)
        .with_count_before("position", F.lit(True))
        .with_count_before("faults", ~is_allowed)
        .to_frame()
    )
    in_order = is_allowed & (F.col("faults") == 0)
    return walked.select(
        "conversation.conv_id",
        "position",
        "role",
        _build_segments(role, F.col("text"), template).alias("segments"),
        in_order.alias("in_order"),
        (in_order & role.isin(*template.last_roles)).alias("accepting"),
    )


def render(formatted: DataFrame, turns_per_row: int | None = None) -> DataFrame:
    """Gather formatted turns into training examples.

    Gives ``conv_id``, ``part``, the whole ``text``, its ``segments``, and ``in_order`` and
    ``accepting`` after the last turn. A conversation is one row, so it has to fit in memory,
    unless ``turns_per_row`` cuts it into numbered parts.
    """
    part = (
        F.lit(0)
        if turns_per_row is None
        else F.floor(F.col("position") / turns_per_row)
    )
    turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    gathered = formatted.groupBy("conv_id", part.cast("long").alias("part")).agg(
        F.flatten(turns["segments"]).alias("segments"),
        F.bool_and("in_order").alias("in_order"),
        F.max_by("accepting", "position").alias("accepting"),
    )
    return gathered.withColumn("text", F.array_join("segments.text", ""))


def parse(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Read a rendered text back as an array of ``role`` and ``text``."""

    def read_turn(turn: Column) -> Column:
        inside = F.substring_index(turn, template.turn_end, 1)
        role = template.unescaped(F.substring_index(inside, template.role_end, 1))
        body = template.unescaped(F.substring_index(inside, template.role_end, -1))
        return F.struct(role.alias("role"), body.alias("text"))

    pieces = F.split(text, re.escape(template.turn_start))
    return F.transform(F.filter(pieces, lambda _, index: index > 0), read_turn)


def loss_text(segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Everything under the loss mask, unescaped, with nothing in between."""
    masked = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(F.array_join(masked["text"], ""))


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    is_trained = role.isin(*template.loss_roles)
    header = F.concat(
        F.lit(template.turn_start), template.escaped(role), F.lit(template.role_end)
    )
    return F.array(
        segment(header, F.lit(False)),
        segment(template.escaped(text), is_trained),
        segment(F.lit(template.turn_end), is_trained & F.lit(template.loss_on_end)),
    )
