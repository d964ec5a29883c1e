"""DuckDB reference query for the expanded hyperparameter grid in ``tuning``."""

# Hyperparameter values are listed in ascending order, with unlimited depth (NULL) first.
STANDARD_CANDIDATES = """
WITH families(place, model_name, cs, rates, depths, has_trees) AS (VALUES
    (1, 'DummyClassifier_most_frequent', [NULL], [NULL], [NULL], false),
    (2, 'DummyClassifier_stratified', [NULL], [NULL], [NULL], false),
    (3, 'LogisticRegression_balanced', [0.1, 1, 10], [NULL], [NULL], false),
    (4, 'DecisionTreeClassifier_balanced', [NULL], [NULL], [NULL, 4, 8, 16], false),
    (5, 'RandomForestClassifier_balanced', [NULL], [NULL], [NULL, 8, 16], true),
    (6, 'ExtraTreesClassifier_balanced', [NULL], [NULL], [NULL, 8, 16], true),
    (7, 'GradientBoostingClassifier', [NULL], [0.05, 0.1], [2, 3], true),
    (8, 'HistGradientBoostingClassifier', [NULL], [0.05, 0.1], [NULL], true)
), with_c AS (
    SELECT *, unnest(cs)::DOUBLE AS c FROM families
), with_rate AS (
    SELECT *, unnest(rates)::DOUBLE AS learning_rate FROM with_c
), with_depth AS (
    SELECT *, unnest(depths) AS max_depth FROM with_rate
), settings AS (
    SELECT *, unnest(CASE WHEN has_trees THEN [10, 30, 50, 70, 100, 200] ELSE [NULL] END) AS trees
    FROM with_depth
), selections AS (
    SELECT DISTINCT search_id, unnest([
        NULL, least(5, len(features))::VARCHAR, least(10, len(features))::VARCHAR, 'all'
    ]) AS selector_k
    FROM searches
)
SELECT search_id, (row_number() OVER (
           PARTITION BY search_id
           ORDER BY place, selector_k IS NOT NULL, c, learning_rate, max_depth NULLS FIRST, trees,
                    try_cast(selector_k AS INT) NULLS LAST
       ) - 1)::INT AS grid_index,
       model_name, c, max_depth, trees, learning_rate, selector_k
FROM (SELECT *, unnest((SELECT list(settings) FROM settings), max_depth := 2) FROM selections)
"""
