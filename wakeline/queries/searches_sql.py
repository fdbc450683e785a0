"""DuckDB reference SQL for the queries on hyperparameter search logs."""


def _settings(candidate_col: str) -> str:
    return f"""['identity', 'tanh', 'relu'][{candidate_col} // 81 + 1] AS activation,
        [5e-5, 5e-4, 5e-3][{candidate_col} // 27 % 3 + 1] AS alpha,
        [5, 10, 50][{candidate_col} // 9 % 3 + 1]::BIGINT AS hidden_size,
        [1e-2, 1e-3, 1e-4][{candidate_col} // 3 % 3 + 1] AS learning_rate_init,
        ['lbfgs', 'sgd', 'adam'][{candidate_col} % 3 + 1] AS solver"""


_RANKING_CTES = """
    fits AS (SELECT DISTINCT * FROM cv_scores
        WHERE candidate BETWEEN 0 AND 242 AND fold BETWEEN 0 AND 4),
    candidates AS (SELECT search_id, candidate, count(*) FILTER (isfinite(score)) AS n_folds,
        if(n_folds = 5, avg(score) FILTER (isfinite(score)), NULL) AS mean_test_score,
        if(n_folds = 5, stddev_pop(score) FILTER (isfinite(score)), NULL) AS std_test_score
        FROM fits GROUP BY search_id, candidate),
    ranking AS (SELECT *, if(n_folds = 5, rank() OVER (PARTITION BY search_id
        ORDER BY round(mean_test_score, 9) DESC NULLS LAST), NULL) AS rank_test_score
        FROM candidates),
    scored AS (SELECT * FROM ranking WHERE n_folds = 5)"""

CANDIDATE_RANKING = f"WITH {_RANKING_CTES} SELECT * FROM ranking"

TOP_CANDIDATES = f"""WITH {_RANKING_CTES}
    SELECT search_id, candidate, rank_test_score, mean_test_score, {_settings("candidate")}
    FROM scored WHERE rank_test_score <= 10"""

SEARCH_WINNERS = f"""WITH {_RANKING_CTES}
    SELECT *, {_settings("best_candidate")}
    FROM (SELECT search_id, count(*) AS n_scored, count(*) FILTER (rank_test_score = 1) AS n_tied,
        first(candidate ORDER BY rank_test_score, candidate) AS best_candidate,
        first(mean_test_score ORDER BY rank_test_score, candidate) AS best_score,
        best_score - max(mean_test_score) FILTER (rank_test_score > 1) AS margin
        FROM scored GROUP BY search_id)"""

POOLED_STDDEV = f"""WITH {_RANKING_CTES}
    SELECT search_id, count(*) AS n_scored,
        sqrt(9 * sum(std_test_score ** 2) / (n_scored * 9)) AS pooled_std,
        sqrt(9 * sum(std_test_score ** 2) / n_scored * 9) AS pooled_std_legacy
    FROM scored GROUP BY search_id"""

HYPERPARAMETER_EFFECTS = f"""WITH {_RANKING_CTES}
    SELECT setting, candidate // period % 3 AS value_index, count(*) AS n_candidates,
        avg(mean_test_score) AS mean_score, max(mean_test_score) AS best_score,
        count(DISTINCT search_id) FILTER (rank_test_score = 1) AS n_wins
    FROM (SELECT *, unnest([81, 27, 9, 3, 1]) AS period,
        unnest(['activation', 'alpha', 'hidden_size', 'learning_rate_init', 'solver']) AS setting
        FROM scored)
    GROUP BY ALL"""

REMAINING_FITS = f"""WITH {_RANKING_CTES},
    needed AS (SELECT search_id, fit // 5 AS candidate, fit % 5 AS fold
        FROM (SELECT search_id, unnest(range(1215)) AS fit
            FROM (SELECT DISTINCT search_id FROM cv_scores)))
    SELECT search_id, candidate, fold, if(fits.fold IS NULL, 'missing', 'failed') AS reason,
        {_settings("candidate")}
    FROM needed LEFT JOIN fits USING (search_id, candidate, fold)
    WHERE isfinite(score) IS NOT TRUE"""
