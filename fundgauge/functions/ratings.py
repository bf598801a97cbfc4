"""Expressions that map returns and probabilities to the five rating classes and their names."""

# Names of classes 0 to 4.
RATING_NAMES = ("STRONG_SELL", "SELL", "HOLD", "BUY", "STRONG_BUY")
CLASSES = range(len(RATING_NAMES))
HOLD = RATING_NAMES.index("HOLD")

# Forecast horizon: a rating predicts the return over this many bars.
HORIZON_BARS = 5

# Minimum absolute returns for a buy or sell, and for a strong buy or sell.
MOVE_THRESHOLD = 0.01
STRONG_MOVE_THRESHOLD = 0.03


def classify_return(
    value: str,
    threshold: float = MOVE_THRESHOLD,
    strong_threshold: float = STRONG_MOVE_THRESHOLD,
) -> str:
    """Map a return to its class. Boundaries go to the class farther from HOLD; null stays null."""
    return (
        f"CASE WHEN {value} <= {-strong_threshold}D THEN 0 WHEN {value} <= {-threshold}D THEN 1"
        f" WHEN {value} < {threshold}D THEN 2 WHEN {value} < {strong_threshold}D THEN 3"
        f" WHEN {value} IS NOT NULL THEN 4 END"
    )


def class_name(class_index: str) -> str:
    """Map a class index to its rating name, or null if the index is unknown."""
    cases = " ".join(
        f"WHEN {index} THEN '{name}'" for index, name in enumerate(RATING_NAMES)
    )
    return f"CASE {class_index} {cases} END"


def class_number(name: str) -> str:
    """Map a rating name to its class index, or null if there is no exact match."""
    cases = " ".join(
        f"WHEN '{rating_name}' THEN {index}"
        for index, rating_name in enumerate(RATING_NAMES)
    )
    return f"CASE {name} {cases} END"


def class_change(current: str, previous: str) -> str:
    """Label the change from the previous class as first, upgrade, downgrade or unchanged."""
    return (
        f"CASE WHEN {previous} IS NULL THEN 'first' WHEN {current} > {previous} THEN 'upgrade'"
        f" WHEN {current} < {previous} THEN 'downgrade' ELSE 'unchanged' END"
    )


def most_probable_class(probabilities: str, classes: str | None = None) -> str:
    """Return the class with the highest probability, breaking ties by lowest class.

    ``classes`` gives the class of each probability and defaults to the zero-based array index.
    """
    if classes is None:
        return f"int(array_position({probabilities}, array_max({probabilities})) - 1)"
    sort_keys = f"zip_with({probabilities}, {classes}, (p, c) -> struct(-p AS doubt, c AS class))"
    return f"array_min({sort_keys}).class"


def brier_score(probabilities: str, label: str) -> str:
    """Compute the squared error (0 to 2) between five class probabilities and the one-hot label."""
    return " + ".join(
        f"pow({probabilities}[{c}] - int({label} = {c}), 2)" for c in CLASSES
    )
