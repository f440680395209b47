"""Abuse detection grammar, composed from small weighted finite-state transducers.

Each transducer reads a clause as a sequence of word classes, rewrites some of them and weights each
transition. Their composition is a single transition table that gives a word's abuse score from its
class and the current state. Weights are multiplied across transducers and summed over the clause.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Transducer alphabet: the word classes, plus the ``MATCH`` output symbol."""

    OTHER = 0
    STOP = 1
    INSULT = 2
    VIOLENCE = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    MATCH = 7


# Words of each class in English, German, French and Spanish. More insults are learned from labels.
SEED_WORDS = {
    Symbol.INSULT: "idiot idiots moron morons imbecile cretin bastard scumbag asshole"
    " dummkopf trottel arschloch imbécile crétin connard abruti idiota imbécil gilipollas",
    Symbol.VIOLENCE: "kill murder hurt strangle stab shoot destroy"
    " töte erschieße erwürge tuerai étranglerai mataré estrangularé",
    Symbol.TARGET: "you you're your yourself du dich dir euch tu toi te vous tú eres usted",
    Symbol.NEGATION: "not no never isn't aren't wasn't weren't don't won't wouldn't"
    " nicht kein keine nie niemals ne pas jamais nunca",
    Symbol.REPORT: "said says wrote writes claimed reported quoted shouted"
    " sagte schrieb behauptete dit écrit déclaré dijo escribió afirmó",
}

TARGETED_INSULT_WEIGHT = 4.0
THREAT_WEIGHT = 6.0
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.2


class Arc(NamedTuple):
    """A transducer transition: next state, output symbol and weight."""

    state: int
    output: Symbol
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: ``arcs[state][symbol]``, starting in state 0."""

    arcs: list[list[Arc]]

    @classmethod
    def explore(cls, start, transition: Callable) -> Transducer:
        """Build a transducer by enumerating the states reachable from ``start``.

        ``transition(state, symbol)`` returns the :class:`Arc` to follow.
        """
        state_ids, states, arcs = {start: 0}, [start], []
        for state in states:
            arcs.append([])
            for symbol in Symbol:
                arc = transition(state, symbol)
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
                arcs[-1].append(arc._replace(state=state_ids[arc.state]))
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.explore((0, 0), transition)


def reported_speech() -> Transducer:
    """Down-weight the rest of a clause after a reporting verb, since it quotes someone else."""

    def transition(is_reported: bool, symbol: Symbol) -> Arc:
        return Arc(
            is_reported or symbol == Symbol.REPORT,
            symbol,
            REPORTED_SPEECH_WEIGHT if is_reported else 1.0,
        )

    return Transducer.explore(False, transition)


def negation() -> Transducer:
    """Down-weight the three words that follow a negation."""
    return _build_window_transducer(
        3, Symbol.NEGATION, {symbol: (symbol, NEGATION_WEIGHT) for symbol in Symbol}
    )


def threat() -> Transducer:
    """Match a violent verb only if a target is just before it ("te mataré") or soon after it."""
    target_first = _build_window_transducer(
        1, Symbol.TARGET, {Symbol.VIOLENCE: (Symbol.MATCH, THREAT_WEIGHT)}
    )
    verb_first = _build_window_transducer(
        3, Symbol.VIOLENCE, {Symbol.TARGET: (Symbol.MATCH, THREAT_WEIGHT)}
    )
    return target_first.compose(verb_first)


def target() -> Transducer:
    """Up-weight insults that occur within five words after a target."""
    return _build_window_transducer(
        5, Symbol.TARGET, {Symbol.INSULT: (Symbol.INSULT, TARGETED_INSULT_WEIGHT)}
    )


def insult() -> Transducer:
    """Mark insults as matches, and give zero weight to all symbols that remain unmatched."""

    def transition(state: int, symbol: Symbol) -> Arc:
        if symbol in (Symbol.INSULT, Symbol.MATCH):
            return Arc(state, Symbol.MATCH)
        return Arc(state, Symbol.OTHER, 0.0)

    return Transducer.explore(0, transition)


def abuse_grammar() -> Transducer:
    """Compose all five transducers into one."""
    return reduce(
        Transducer.compose,
        [reported_speech(), negation(), threat(), target(), insult()],
    )


def _build_window_transducer(
    window_size: int, trigger: Symbol, rewrites: dict[Symbol, tuple[Symbol, float]]
) -> Transducer:
    """Build a transducer that applies ``rewrites`` for ``window_size`` words after ``trigger``."""

    def transition(remaining: int, symbol: Symbol) -> Arc:
        rewritten = (
            rewrites[symbol] if remaining and symbol in rewrites else (symbol, 1.0)
        )
        return Arc(
            window_size if symbol == trigger else max(remaining - 1, 0), *rewritten
        )

    return Transducer.explore(0, transition)
