floor(epoch_us($1) / 86400000000)::BIGINT
