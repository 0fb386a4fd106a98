"""Run a corpus job by name: ``python -m lakeshape.llm run simhash_components /data/corpus``."""

from lakeshape.cli import main
from lakeshape.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.simhash_components,
    queries.toxicity_scores,
    queries.text_likelihoods,
    queries.source_mix,
    queries.shuffled_shards,
    queries.stored_token_ids,
    queries.sampled_segmentations,
    queries.nearest_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
