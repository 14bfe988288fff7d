from fairline.models.calibration import fit_isotonic


def test_fit_isotonic_evaluates_input_once(spark):
    n_scored = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_scored.add(len(batch))
            yield batch

    df = spark.range(0, 160, 1, 2).selectExpr(
        "id % 4 / 4 AS p", "int(id div 40 < id % 4) AS y"
    )
    model = fit_isotonic(df.mapInArrow(count_rows, df.schema), "p", "y")
    assert n_scored.value == 160
    assert model.predictions.toArray().tolist() == [0, 0.25, 0.5, 0.75]
