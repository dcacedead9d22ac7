"""Voters: lexicon and regex labelling functions that either fire, voting for one class, or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaywatch.llm.toxicity.terms import STEM_LENGTHS, MinedTerms, find_term_hits
from quaywatch.llm.words import normalize_texts, split_words

# The label model holds one row per observed vote combination, so the number of voters must be bounded.
MAX_VOTERS = 22


@dataclass(frozen=True)
class Voter:
    """Labelling function that fires if its RE2 ``pattern`` matches the raw text or enough words match its ``terms``.

    Matching words must number at least ``min_hits`` and make up at least ``min_share`` of the words in the text.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0
    says_toxic: bool = True

    def __post_init__(self):
        if any(
            term.endswith("*") and len(term) - 1 not in STEM_LENGTHS
            for term in self.terms
        ):
            raise ValueError(
                f"the stems of {self.name} must have {STEM_LENGTHS[0]} to {STEM_LENGTHS[-1]} letters"
            )


def _build_lexicon_voter(name: str, terms: str, says_toxic: bool = True) -> Voter:
    """Build a voter from whitespace-separated terms. Each stem is also added as an exact word."""
    return Voter(
        name,
        tuple(sorted({*terms.split(), *terms.replace("*", "").split()})),
        says_toxic=says_toxic,
    )


# Common abusive and courteous wording. Corpus- and language-specific terms are mined from labelled examples.
VOTERS = (
    _build_lexicon_voter(
        "name_calling",
        "idiot* moron* imbecil* loser* clown* jerk jerks cretin* dimwit* halfwit* buffoon*",
    ),
    _build_lexicon_voter(
        "belittling",
        "stupid* dumb dumbass pathetic worthless brainless spineless talentless",
    ),
    _build_lexicon_voter(
        "disgust",
        "disgusting repulsive revolting vile scum scumbag* trash filth vermin subhuman",
    ),
    _build_lexicon_voter(
        "profanity",
        "fuck* shit shitty bullshit asshole* bitch* bastard* wanker* dickhead",
    ),
    _build_lexicon_voter(
        "foreign_insults",
        "arschloch dummkopf abschaum connard* salaud* abruti* gilipollas pendej* estúpid*",
    ),
    _build_lexicon_voter(
        "courtesy",
        "please thanks thank kindly sincerely grateful danke merci gracias",
        says_toxic=False,
    ),
    _build_lexicon_voter(
        "scholarship",
        "theorem hypothesis methodology bibliography appendix",
        says_toxic=False,
    ),
    Voter(
        "personal_attack",
        pattern=r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|fool|joke|ugly|suck)\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    ),
    Voter(
        "ill_wish",
        pattern=r"(?i)\b(?:kill yourself|drop dead|go to hell|hope you die)\b",
    ),
    Voter(
        "silencing",
        pattern=r"(?i)\b(?:shut up|shut your mouth|get lost|nobody (?:likes|wants) you)\b",
    ),
    Voter(
        "masked_profanity",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)",
    ),
    Voter("shouting", pattern=r"(?:[A-Z]{3,} ){2}[A-Z]{3,}!"),
)


def build_mined_voters(mined: MinedTerms) -> list[Voter]:
    """Build voters with increasing thresholds, since a long non-toxic text can easily match one low-precision term."""
    terms = mined.leading + mined.supporting
    voters = [
        Voter("leading_term", mined.leading),
        Voter("supporting_term", mined.supporting),
        Voter("two_mined_terms", terms, min_hits=2),
        Voter("many_mined_terms", terms, min_hits=4),
        Voter("dense_mined_terms", terms, min_hits=2, min_share=0.005),
    ]
    return [voter for voter in voters if voter.terms]


class VoterEnsemble:
    """Applies all voters in one pass over the words. ``extra_terms`` are matched as features but do not vote."""

    def __init__(self, voters: Sequence[Voter], extra_terms: Sequence[str] = ()):
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(
                f"there must be 1 to {MAX_VOTERS} voters, the mined ones included"
            )
        self.voters = list(voters)
        self.terms = sorted(
            {*extra_terms, *(term for voter in voters for term in voter.terms)}
        )
        self._uses_term = [np.isin(self.terms, voter.terms) for voter in voters]

    def _examine(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vote matrix (texts by voters), and the text index and term index of every term hit."""
        words = split_words(normalize_texts(texts))
        positions, term_indices = find_term_hits(words, self.terms)
        text_indices = words.owners[positions]
        votes = np.zeros((len(texts), len(self.voters)), bool)
        for voter_index, (voter, uses_term) in enumerate(
            zip(self.voters, self._uses_term)
        ):
            voter_hits = np.flatnonzero(uses_term[term_indices])
            unique_hits = voter_hits[
                np.unique(positions[voter_hits], return_index=True)[1]
            ]
            thresholds = np.maximum(
                voter.min_hits, voter.min_share * np.diff(words.bounds)
            )
            votes[:, voter_index] = (
                np.bincount(text_indices[unique_hits], minlength=len(texts))
                >= thresholds
            )
            if voter.pattern:
                votes[:, voter_index] |= pc.match_substring_regex(
                    texts, voter.pattern
                ).to_numpy(zero_copy_only=False)
        return votes, text_indices, term_indices

    def ballots(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return a vote bitmask for each text, with one bit set per voter that fires."""
        return self._examine(texts)[0] @ (1 << np.arange(len(self.voters)))

    def features(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each text's feature indices: voters that fire, then matched terms offset by the number of voters."""
        votes, hit_text_indices, term_indices = self._examine(texts)
        vote_text_indices, voter_indices = np.nonzero(votes)
        keys = np.unique(
            np.concatenate(
                [
                    vote_text_indices << 32 | voter_indices,
                    hit_text_indices << 32 | len(self.voters) + term_indices,
                ]
            )
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(keys >> 32, np.arange(len(texts) + 1)), keys & 2**32 - 1
        )
