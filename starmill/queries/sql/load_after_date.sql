-- uses: chosen_batches=batches_around_skip, filed_facts
SELECT * FROM filed_facts
