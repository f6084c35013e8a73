from fleetspark.cli import main

raise SystemExit(main())
