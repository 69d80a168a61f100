"""Text corpus preparation for language-model training: filtering, de-duplication, mixing and sharding of documents."""
