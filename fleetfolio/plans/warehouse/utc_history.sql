SELECT * REPLACE (
    make_timestamp(epoch_us(effective_from)) AS effective_from,
    make_timestamp(epoch_us(effective_to)) AS effective_to
)
FROM driver_history
