-- At 150 km a day a kilometre takes 576 seconds; halves round to even.
$1 // 576000000 + if(2 * ($1 % 576000000) + $1 // 576000000 % 2 > 576000000, 1, 0)
