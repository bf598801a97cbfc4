"""MLlib rating model: feature scaling, training, persistence, evaluation and explainability."""
