"""ML components: matrix factorisation, scaling, clustering, recommendations and click propensity."""
