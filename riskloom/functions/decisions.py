"""Convert default probabilities to predictions and decision labels."""

from riskloom.functions import sql

THRESHOLD = 0.5

# Callers depend on the exact wording of these decision labels.
DEFAULT_LABEL = "Défaut de paiement"
NO_DEFAULT_LABEL = "Pas de défaut de paiement"


def prediction(score: str = "p_default", threshold: float = THRESHOLD) -> str:
    """Return 1 if the score exceeds the threshold, 0 if it does not, and null if it is null."""
    return f"int({score} > {sql.number(threshold)})"


def decision_label(
    predicted: str, default: str = DEFAULT_LABEL, no_default: str = NO_DEFAULT_LABEL
) -> str:
    """Map a prediction of 1 to ``default`` and any other value to ``no_default``, preserving nulls."""
    return f"CASE {predicted} = 1 WHEN true THEN {sql.text(default)} WHEN false THEN {sql.text(no_default)} END"


def decision_columns() -> list[str]:
    """Return the output columns shared by all scoring jobs: ``p_default``, ``prediction`` and ``decision``."""
    return [
        "p_default",
        f"{prediction()} AS prediction",
        f"{decision_label(prediction())} AS decision",
    ]
