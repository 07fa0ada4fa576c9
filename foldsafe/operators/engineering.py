"""Row-level passenger features. They use no other rows, so they cannot leak between folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from foldsafe.functions import passengers as P
from foldsafe.functions.numbers import bin_by_bounds, to_indicator
from foldsafe.functions.text import composite_key

# Inclusive age limits for boys in `is_protected` and for children sharing women's `survival_prior`.
PROTECTED_BOY_AGE = 18
PRIOR_CHILD_AGE = 14


def _group_id() -> Column:
    # Adding zero normalizes -0.0 to 0.0, which would otherwise cast to a different string.
    fare = (coalesce("fare", lit(-1.0)) + 0.0).cast("string")
    return composite_key(
        col("surname"), col("ticket"), fare, coalesce("embarked", lit(""))
    )


def engineer(manifest: DataFrame) -> DataFrame:
    """Add the row-level features to a passenger manifest and drop `full_name` after parsing it."""
    name = col("full_name")
    age = col("age")
    sex = col("sex")
    cabin = col("cabin")
    title = col("title")
    family_size = col("family_size")
    is_master = title == "Master"
    is_boy = (sex == "male") & (age <= PROTECTED_BOY_AGE)
    parsed = manifest.withColumns(
        {
            "title": P.extract_common_title(name),
            "surname": P.extract_surname(name),
            "raw_deck": P.extract_cabin_deck(cabin),
            "has_cabin": to_indicator(cabin.isNotNull()),
            "ticket_prefix": P.extract_ticket_prefix(col("ticket")),
            "family_size": P.family_size(),
        }
    )
    return parsed.drop("full_name").withColumns(
        {
            "title_code": P.title_code(title),
            "family_category": bin_by_bounds(family_size, P.FAMILY_SIZE_BOUNDS),
            "is_alone": to_indicator(family_size == 1),
            "age_band": P.age_band(age),
            "is_mother": to_indicator(
                P.is_female() & (title == "Mrs") & (col("parch") > 0)
            ),
            "is_protected": to_indicator(P.is_woman_or_child(is_master, is_boy)),
            "survival_prior": P.survival_prior(
                P.is_woman_or_child(is_master, age <= PRIOR_CHILD_AGE)
            ),
            "sex_pclass": concat(sex, lit("_"), col("pclass").cast("string")),
            "title_sex": concat(title, lit("_"), sex),
            "group_id": _group_id(),
        }
    )
