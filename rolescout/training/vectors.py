"""Convert feature rows to sparse vectors for MLlib classifiers."""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rolescout.models import Encoder
from rolescout.operators.bounded import lookup_table
from rolescout.schema import FEATURES


def assemble_feature_vectors(
    df: DataFrame, encoder: Encoder, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Encode one role's rows as a ``features`` vector with that role's encoder, keeping ``passthrough_cols``."""
    champions_df = lookup_table(
        df.sparkSession, enumerate(encoder.champions), "_pick int, _champion string"
    )
    indexed_df = df.join(
        champions_df, col("champion_name").eqNullSafe(col("_champion")), "left"
    )

    # Unknown champions map to an extra last category, which OneHotEncoder drops. Setting num_vals avoids a scan in fit().
    category_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(encoder.champions) + 1}
    }
    champion_index = coalesce("_pick", lit(len(encoder.champions))).alias(
        "_pick", metadata=category_metadata
    )
    scaled_cols = {
        f"_{name}": ((col(name) - mean) / scale).alias(f"_{name}")
        for name, mean, scale in zip(
            FEATURES, encoder.means.tolist(), encoder.scales.tolist(), strict=True
        )
    }
    features_df = indexed_df.select(
        *passthrough_cols, *scaled_cols.values(), champion_index
    )
    features_df = (
        OneHotEncoder(inputCol="_pick", outputCol="_indicators")
        .fit(features_df)
        .transform(features_df)
    )
    vectors_df = VectorAssembler(
        inputCols=[*scaled_cols, "_indicators"], outputCol="features"
    ).transform(features_df)
    # Replace the assembler's metadata so that trees split one-hot features by threshold, like any other feature.
    return vectors_df.select(
        *passthrough_cols,
        col("features").alias("features", metadata={"num_slots": encoder.num_slots}),
    )
