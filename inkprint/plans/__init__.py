"""Jobs over a folder of corpus tables: statistics, classifiers, embeddings, ETL, upsert."""
